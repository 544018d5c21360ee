-- Rows, nulls, distinct values and longest text of each raw column.
WITH profiles AS (
    UNPIVOT (
        SELECT 'raw_business' AS table_name, [
            count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)
        ] FROM raw_business
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE facts
    UNION ALL
    UNPIVOT (
        SELECT 'raw_review' AS table_name, [
            count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)
        ] FROM raw_review
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE facts
    UNION ALL
    UNPIVOT (
        SELECT 'raw_user' AS table_name, [
            count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)
        ] FROM raw_user
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE facts
    UNION ALL
    UNPIVOT (
        SELECT 'raw_checkin' AS table_name, [
            count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)
        ] FROM raw_checkin
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE facts
    UNION ALL
    UNPIVOT (
        SELECT 'raw_tip' AS table_name, [
            count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            max(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)
        ] FROM raw_tip
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE facts
)
SELECT table_name, column_name, facts[1] AS n_rows, facts[1] - facts[2] AS n_null,
       facts[3] AS n_distinct, facts[4]::INTEGER AS max_length
FROM profiles
