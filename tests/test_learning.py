"""Test model quality on held-out data and invariants that must hold for any input."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, upper, xxhash64

from reviewlake.learning import (
    closures,
    ratings,
    recommendations,
    segments,
    sentiment,
    topics,
)
from reviewlake.sources import schemas
from tests import awkward
from tests.support import collect_sorted_rows, run_sql, create_df

REVIEWS_SQL = """
    SELECT DISTINCT *, date >= '2019' AS is_new FROM raw_review
    WHERE try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
"""

EDGE_CASE_DATASETS = ["tiny_dir", "awkward_dir", "empty_dir"]
REALISTIC_DATASETS = ["sample_dir", "large_dir"]


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


parametrize_edge_case_datasets = pytest.mark.parametrize(
    "data_dir", EDGE_CASE_DATASETS, indirect=True
)
parametrize_realistic_datasets = pytest.mark.parametrize(
    "data_dir", REALISTIC_DATASETS, indirect=True
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


@parametrize_edge_case_datasets
def test_every_holdout_review_gets_probability_from_text_only(spark, data_dir):
    scored = sentiment.learn_review_sentiment(spark, data_dir).toPandas()
    holdout = run_sql(data_dir, REVIEWS_SQL).filter("is_new").df()
    assert sorted(scored.review_id) == sorted(holdout.review_id)
    assert scored.p_positive.between(0, 1).all()
    assert (scored.predicted_positive == (scored.p_positive >= 0.5)).all()
    assert (
        scored.merge(holdout).groupby("text", dropna=False).p_positive.nunique() == 1
    ).all()


@parametrize_realistic_datasets
def test_review_sentiment_meets_auc_threshold_on_holdout(spark, data_dir):
    scored = sentiment.learn_review_sentiment(spark, data_dir).toPandas()
    rated = scored.merge(
        run_sql(data_dir, REVIEWS_SQL).filter("stars BETWEEN 1 AND 5").df()
    )
    assert compute_roc_auc(rated.p_positive, rated.stars > 3) >= 0.82


def test_sentiment_handles_negation_and_ignores_case(spark):
    examples = {"good": 5.0, "not bad": 4.0, "bad": 1.0, "not good": 2.0}
    train_df = spark.createDataFrame(
        list(examples.items()) * 20, "text string, stars double"
    )
    texts = train_df.select(upper("text").alias("text")).distinct()
    predicted = {
        text: p > 0.5 for text, p in sentiment.classify_texts(train_df, texts).collect()
    }
    assert predicted == {"GOOD": True, "NOT BAD": True, "BAD": False, "NOT GOOD": False}


def test_sentiment_handles_constant_labels(spark):
    train_df = spark.createDataFrame(
        [("fine", 5.0), (None, 5.0)], "text string, stars double"
    )
    texts = train_df.select("text")
    assert all(
        row.p_positive > 0.5
        for row in sentiment.classify_texts(train_df, texts).collect()
    )
    assert {
        row.predicted_stars
        for row in sentiment.predict_text_ratings(train_df, texts).collect()
    } == {5.0}


def test_training_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    class TermCountingEstimator:
        def fit(self, dataset):
            rows = dataset.select(
                spark_partition_id().alias("task"), "features"
            ).collect()
            return np.bincount(
                [r.task for r in rows], [r.features.numNonzeros() for r in rows]
            )

    monkeypatch.setattr(sentiment, "TERMS_PER_TASK", 1500, raising=False)
    for n_texts in (3000, 9000):
        texts = spark.range(n_texts, numPartitions=1).select(
            lit("not bad").alias("text")
        )
        term_counts = sentiment._fit(TermCountingEstimator(), texts, lit(4))
        assert term_counts.sum() == 3 * n_texts and term_counts.max() < 2000


@parametrize_edge_case_datasets
def test_every_tip_with_text_is_scored(spark, data_dir):
    scored = sentiment.learn_tip_sentiment(spark, data_dir).toPandas()
    tips = run_sql(data_dir, "SELECT business_id, text FROM raw_tip").df().dropna()
    assert (
        dict(zip(scored.business_id, scored.n_tips))
        == tips.business_id.value_counts().to_dict()
    )
    assert scored.avg_predicted_stars.between(1, 5).all()


@parametrize_realistic_datasets
def test_tip_scores_correlate_with_review_stars(spark, data_dir):
    query = """
        SELECT business_id, avg(stars) AS stars FROM (SELECT DISTINCT * FROM raw_review)
        WHERE text IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) >= 5
    """
    scored = (
        sentiment.learn_tip_sentiment(spark, data_dir).where("n_tips >= 5").toPandas()
    )
    joined = scored.merge(run_sql(data_dir, query).df())
    assert joined.avg_predicted_stars.corr(joined.stars) >= 0.4


def load_valid_ratings(data_dir: str) -> pd.DataFrame:
    rated = run_sql(data_dir, REVIEWS_SQL).filter("stars BETWEEN 1 AND 5").df()
    return rated.dropna(subset=["user_id", "business_id"])


@parametrize_edge_case_datasets
def test_every_holdout_rating_is_predicted_from_user_and_business_ids(spark, data_dir):
    predicted = ratings.predict_ratings(spark, data_dir).toPandas()
    assert sorted(predicted.review_id) == sorted(
        load_valid_ratings(data_dir).query("is_new").review_id
    )
    assert predicted.predicted_stars.between(1, 5).all()
    assert (
        predicted.groupby(["user_id", "business_id"]).predicted_stars.nunique() == 1
    ).all()


@parametrize_realistic_datasets
def test_predicted_ratings_beat_mean_baseline(spark, data_dir):
    predicted = ratings.predict_ratings(spark, data_dir).toPandas()
    train_mean = load_valid_ratings(data_dir).query("not is_new").stars.mean()
    error = np.linalg.norm(predicted.stars - predicted.predicted_stars)
    assert error <= 0.93 * np.linalg.norm(predicted.stars - train_mean)


def load_user_histories(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the known business IDs each user reviewed before 2019 and from 2019 onward."""
    query = f"FROM ({REVIEWS_SQL}) SEMI JOIN raw_business USING (business_id)"
    reviews = run_sql(data_dir, query).df()
    splits = reviews.query("not is_new"), reviews.query("is_new")
    return tuple(
        split.groupby("user_id").business_id.agg(set).to_dict() for split in splits
    )


@parametrize_edge_case_datasets
def test_recommends_up_to_ten_unseen_businesses_per_user(spark, data_dir):
    recs = (
        recommendations.recommend_businesses(spark, data_dir)
        .toPandas()
        .sort_values("rank")
    )
    train, _ = load_user_histories(data_dir)
    candidates = set().union(*train.values())
    assert set(recs.user_id) <= set(train)
    for user, seen in train.items():
        user_recs = recs[recs.user_id == user]
        assert list(user_recs["rank"]) == list(
            range(1, min(10, len(candidates - seen)) + 1)
        )
        assert user_recs.b_id.is_unique and set(user_recs.b_id) <= candidates - seen
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


@parametrize_realistic_datasets
def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recs = recommendations.recommend_businesses(spark, data_dir).toPandas()
    recs_by_user = recs.groupby("user_id").b_id.agg(set)
    train, holdout = load_user_histories(data_dir)
    popular = list(pd.Series(list(train.values())).explode().value_counts().index)
    hits = baseline_hits = 0
    for user in train.keys() & holdout.keys():
        unseen = [b for b in popular[: 10 + len(train[user])] if b not in train[user]]
        baseline_hits += bool(set(unseen[:10]) & holdout[user])
        hits += bool(recs_by_user[user] & holdout[user])
    assert hits > 1.15 * baseline_hits


@parametrize_edge_case_datasets
def test_every_labelled_business_gets_closure_probability(spark, data_dir):
    risks = collect_sorted_rows(closures.predict_closure(spark, data_dir))
    query = "SELECT business_id, is_open = '0' FROM raw_business WHERE is_open IN ('0', '1')"
    assert [row[:2] for row in risks] == sorted(run_sql(data_dir, query).fetchall())
    assert all(0 <= p_closed <= 1 for *_, p_closed in risks)


@parametrize_realistic_datasets
def test_closure_probabilities_meet_auc_and_calibration_thresholds(spark, data_dir):
    risks = closures.predict_closure(spark, data_dir).toPandas()
    assert compute_roc_auc(risks.p_closed, risks.is_closed) >= 0.8
    assert abs(risks.p_closed.mean() - risks.is_closed.mean()) <= 0.05


def test_closure_risk_has_no_label_leakage(spark):
    def score_first_business(is_open: str) -> float:
        rows = [(f"b{n}", is_open if n == 0 else str(n % 2), str(n)) for n in range(40)]
        businesses = spark.createDataFrame(
            rows, "b_id string, is_open string, review_count string"
        )
        businesses = businesses.withColumns({"star": lit("4"), "hours": lit("{}")})
        empty_activity = create_df(spark, schemas.REVIEW), create_df(
            spark, schemas.CHECKIN
        )
        return (
            closures.score_closure_risk(businesses, *empty_activity)
            .where("b_id = 'b0'")
            .first()
            .p_closed
        )

    assert score_first_business("0") == pytest.approx(score_first_business("1"))


def test_closure_model_trains_when_all_ids_hash_to_same_fold(spark):
    ids = spark.range(200, numPartitions=1).withColumn("b_id", col("id").cast("string"))
    is_open = (col("id") % 2).cast("string")
    businesses = ids.where(pmod(xxhash64("b_id"), closures.N_FOLDS) == 0).withColumns(
        {
            "is_open": is_open,
            "review_count": is_open,
            "star": lit("4"),
            "hours": lit("{}"),
        }
    )
    empty_activity = create_df(spark, schemas.REVIEW), create_df(spark, schemas.CHECKIN)
    risks = closures.score_closure_risk(businesses, *empty_activity).collect()
    assert {(row.is_closed, row.p_closed > 0.5) for row in risks} == {
        (True, True),
        (False, False),
    }


@parametrize_edge_case_datasets
def test_segments_are_numbered_without_gaps(spark, data_dir):
    assignments = dict(segments.segment_users(spark, data_dir).collect())
    assert set(assignments) == set(run_sql(data_dir, "FROM raw_user").df().user_id)
    assert sorted(set(assignments.values())) == ([1, 2, 3, 4, 5] if assignments else [])


def test_users_with_identical_features_share_one_segment(spark):
    users = create_df(
        spark, schemas.USER, {"user_id": "a", "fans": -1}, {"user_id": "b", "cool": 0}
    )
    assert collect_sorted_rows(segments.assign_segments(users, 5)) == [
        ("a", 1),
        ("b", 1),
    ]


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark):
    review_counts = {"a": 10**18, "b": 0, "c": 10**18 - 10**9, "d": 0}
    rows = [
        {"user_id": user, "review_count": count}
        for user, count in review_counts.items()
    ]
    assignments = segments.assign_segments(create_df(spark, schemas.USER, *rows), 5)
    assert collect_sorted_rows(assignments) == [("a", 3), ("b", 1), ("c", 2), ("d", 1)]


@parametrize_realistic_datasets
def test_segments_are_compact_and_ordered(spark, data_dir):
    users = segments.segment_users(spark, data_dir).toPandas()
    users = users.merge(run_sql(data_dir, "FROM raw_user").df())
    points = np.log1p(
        users[list(segments.ACTIVITY_COLUMNS)].astype(float).fillna(0).clip(lower=0)
    )
    centroids = points.groupby(users.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment - 1]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.review_count.is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.27 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@parametrize_edge_case_datasets
def test_topic_shares_sum_to_one_for_every_business_with_text(spark, data_dir):
    topic_mix = topics.review_topics(spark, data_dir).toPandas()
    query = "SELECT business_id, text FROM raw_review UNION SELECT business_id, text FROM raw_tip"
    assert set(topic_mix.business_id) == set(
        run_sql(data_dir, query).df().dropna().business_id
    )
    assert (topic_mix.groupby("business_id").size() == 8).all()
    assert np.allclose(topic_mix.groupby("business_id").share.sum(), 1)
    assert (topic_mix.groupby("topic").top_words.nunique() == 1).all()


def test_synthetic_topics_are_recovered(spark):
    vocabularies = {
        "cafe": "espresso latte barista beans croissant muffin mug foam".split(),
        "garage": "brakes tyres mechanic engine clutch exhaust oil gearbox".split(),
        "salon": "haircut stylist fringe shampoo colour blowdry curls nails".split(),
    }
    rng = np.random.default_rng(0)
    texts = [
        (f"{topic}-{i}", "The " + " and really the ".join(rng.choice(vocabulary, 4)))
        for topic, vocabulary in vocabularies.items()
        for i in range(30)
        for _ in range(8)
    ] + [("cafe-0", "12 !!!"), ("cafe-1", None)]
    topic_mix = topics.compute_topic_mix(
        spark.createDataFrame(texts, "business_id string, text string"), 3
    )
    dominant_topics = topic_mix.where("share > 0.8").collect()
    assert len(dominant_topics) == 90
    for row in dominant_topics:
        assert set(row.top_words.split(", ")) == set(
            vocabularies[row.business_id.split("-")[0]]
        )


def test_topics_are_recovered_from_large_vocabulary(spark):
    suffixes = [
        "".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)
    ]
    rng, zipf = np.random.default_rng(0), 1 / np.arange(20, 20 + len(suffixes))
    zipf /= zipf.sum()
    texts = [
        (
            f"{topic}-{i}",
            " ".join(topic + suffix for suffix in rng.choice(suffixes, 3000, p=zipf)),
        )
        for topic in "xyz"
        for i in range(30)
    ]
    assert len({word for _, text in texts for word in text.split()}) > 22_000
    topic_mix = topics.compute_topic_mix(
        spark.createDataFrame(texts, "business_id string, text string"), 3
    )
    dominant_topics = topic_mix.where("share > 0.8").collect()
    assert len(dominant_topics) == 90
    for row in dominant_topics:
        assert [word[0] for word in row.top_words.split(", ")] == [
            row.business_id[0]
        ] * 8


def test_top_words_resolve_hash_collisions_per_topic(spark):
    suffixes = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    words = spark.createDataFrame(
        [(topic + suffix,) for topic in "xy" for suffix in suffixes], ["word"]
    )
    buckets = words.groupBy(pmod(F.hash("word"), lit(topics.N_BUCKETS)))
    bucket_bounds = buckets.agg(F.min("word").alias("x"), F.max("word").alias("y"))
    collision = bucket_bounds.where("x < 'y' AND y > 'y'").orderBy("x").first()
    vocabularies = {
        topic: [collision[topic], *(topic + suffix for suffix in "klmnopq")]
        for topic in "xy"
    }
    rng = np.random.default_rng(0)
    texts = [
        (f"{topic}-{i}", " ".join(rng.choice(vocabulary, 60)))
        for topic, vocabulary in vocabularies.items()
        for i in range(30)
    ]
    topic_mix = topics.compute_topic_mix(
        spark.createDataFrame(texts, "business_id string, text string"), 2
    )
    dominant_topics = topic_mix.where("share > 0.8").collect()
    assert len(dominant_topics) == 60
    for row in dominant_topics:
        assert set(row.top_words.split(", ")) == set(vocabularies[row.business_id[0]])


@pytest.mark.parametrize(
    ("report", "change"),
    [
        (sentiment.learn_review_sentiment, {"stars": 1.0, "business_id": "b9"}),
        (ratings.predict_ratings, {"stars": 1.0}),
        (recommendations.recommend_businesses, {"stars": 1.0, "business_id": "b9"}),
    ],
)
def test_holdout_reviews_do_not_leak_into_training(
    spark, tmp_path_factory, report, change
):
    tables = awkward.make_tables()
    holdout = [
        row | {"review_id": f"later{n}", "date": "2019-01-01 00:00:00", "stars": 5.0}
        for n, row in enumerate(tables["raw_review"])
    ]

    def run_report(new_reviews: list[dict]) -> list:
        updated_tables = tables | {"raw_review": tables["raw_review"] + new_reviews}
        data_dir = awkward.write_extracts(
            tmp_path_factory.mktemp("later"), updated_tables
        )
        return [
            value
            for row in collect_sorted_rows(report(spark, data_dir).drop("stars"))
            for value in row
        ]

    assert run_report([row | change for row in holdout]) == pytest.approx(
        run_report(holdout)
    )
