"""All addresses, numbers and names in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

from reviewlake.llm import personal_data
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 9 <= len(extract_digits(v)) <= 15,
    ),
}


def brute_force_pii_summary(text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_entities_match_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_a😀\n",
        "1.2",
        ".0255",
        "256",
        "4111 1111 1111 1111",
        "a@b.c",
        "+49 30",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = corpus.read_rows(tiny_dir) + make_documents(
        [*EDGE_CASE_TEXTS[:7], *fuzz_texts], 1000
    )
    result_df = personal_data.document_personal_data(
        spark, corpus.write_corpus(tmp_path, rows)
    )
    assert {i: row[1:6] for i, row in collect_by_id(result_df).items()} == {
        row["doc_id"]: brute_force_pii_summary(row["text"]) for row in rows
    }
    assert "Python" not in corpus.get_executed_plan(result_df)


def test_identifying_terms_are_generalised_or_removed(spark):
    def pad_text(seed: int, phrase: str) -> str:
        return f"{generate_text(seed, 30, 40)} {phrase} {generate_text(-seed, 30, 40)}"

    identifying_texts = [
        pad_text(i, "Oakhollow Zyxgrad ann@example.com") + " oakhollow"
        for i in range(1, 5)
    ]
    named_entity_texts = [
        pad_text(i, "treats Blue-Fever with Quorvane") for i in range(5, 9)
    ]
    duplicate_texts = [pad_text(9, "Rareword bob@example.com")] * 4
    clean_texts = [pad_text(i, "oak treats with") for i in range(10, 70)]
    texts = identifying_texts + named_entity_texts + duplicate_texts + clean_texts
    results = collect_by_id(
        personal_data.sanitise(
            create_documents_df(spark, make_documents(texts)), ["blue-fever"]
        )
    )
    assert [results[i].sanitised for i in range(len(texts))] == [
        *(pad_text(i, "oak…  [EMAIL]") + " oak…" for i in range(1, 5)),
        *(pad_text(i, "treats [NAMED] with ") for i in range(5, 9)),
        *[pad_text(9, "Rareword [EMAIL]")] * 4,
        *clean_texts,
    ]
    assert [span.kind for span in results[0].personal_data] == [
        "email",
        "term",
        "term",
        "term",
    ]


def test_identifying_terms_are_detected_at_any_distance_from_entity(spark):
    def make_text(seed: int, name: str, email: str, is_near: bool = False) -> str:
        body = generate_text(seed, 200, 40)
        return f"{body} {name} {email}" if is_near else f"{name} {body} {email}"

    def make_texts(names: list[str], emails: list[str]) -> list[str]:
        never_near, rarely_near, mostly_near, (signer_name, signer_email) = zip(
            names, emails
        )
        return [
            *(make_text(i, *never_near) for i in range(4)),
            *(make_text(i, *rarely_near, i < 13) for i in range(10, 20)),
            *(make_text(i, *mostly_near, i < 29) for i in range(20, 30)),
            *(
                make_text(i, "of the " * 20 + signer_name, signer_email, True)
                for i in range(30, 34)
            ),
            *(generate_text(i, 200, 40) + " oak zyx quo" for i in range(40, 100)),
        ]

    names = ["Oakhollow", "Zyxgrad", "Quorvane", "Yarrowby"]
    texts = make_texts(
        names, [f"{user}@example.com" for user in ("ann", "bob", "cat", "dan")]
    )
    results = collect_by_id(
        personal_data.sanitise(create_documents_df(spark, make_documents(texts)))
    )
    expected = make_texts(["oak…", "zyx…", "quo…", ""], ["[EMAIL]"] * 4)
    assert [results[i].sanitised for i in range(len(texts))] == expected


def test_term_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = []
    for seed in range(150):
        users = rng.sample(range(30), rng.randrange(3))
        names = [
            f"name{user}" for user in [*users, rng.randrange(90)] if rng.random() < 0.8
        ]
        emails = [f"name{user}@example.com" for user in users]
        texts += [
            " ".join([*names, generate_text(seed, 40, 300), *emails])
        ] * rng.choice([1, 1, 4])
    mentions = [list(re.finditer(PII_RULES["email"][0], text)) for text in texts]
    words = [list(re.finditer(r"\w+", text)) for text in texts]
    postings = defaultdict(set)
    for i in range(len(texts)):
        for match in mentions[i] + words[i]:
            postings[match[0]].add(i)

    def is_identifying(term: str, entity: str) -> bool:
        shared_docs = postings[term] & postings[entity]
        self_info = math.log(len(texts) / len(postings[entity]))
        pmi = self_info + math.log(len(shared_docs) / len(postings[term]))
        return len({texts[i] for i in shared_docs}) >= 3 and pmi / self_info >= 0.9

    expected = [
        (i, *word.span())
        for i in range(len(texts))
        for word in words[i]
        if any(is_identifying(word[0], m[0]) for m in mentions[i])
        and not any(m.start() <= word.start() < m.end() for m in mentions[i])
    ]
    results = collect_by_id(
        personal_data.sanitise(create_documents_df(spark, make_documents(texts)))
    )
    spans = [
        (i, s)
        for i in range(len(texts))
        for s in results[i].personal_data
        if s.kind == "term"
    ]
    assert expected and [(i, s.start, s.end) for i, s in spans] == expected


def test_handles_edge_case_inputs(spark):
    expected = {
        text: text for text in [*EDGE_CASE_TEXTS, "1" * 200_000, "a" * 200_000 + "@"]
    }
    expected["a@b" + ".c" * 100_000] = "[EMAIL]"
    expected["1.1.1.1, " * 5000] = "[IP], " * 5000
    expected["\ufeff😀 a@1.2.3.4.org\ufeff end"] = "\ufeff😀 [EMAIL]\ufeff end"
    rows = [make_document(None, text) for text in expected] * 2
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "mentions", "row_id", "Sanitised"
    )
    results = personal_data.sanitise(docs_df).collect()
    assert len(results) == len(rows)
    assert all(
        row.sanitised == expected[row.text] and row.row_id == "mine" for row in results
    )
    assert personal_data.sanitise(create_documents_df(spark, [])).count() == 0
