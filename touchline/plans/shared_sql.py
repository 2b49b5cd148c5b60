"""Common table expressions (CTEs) shared by the SQL versions of the queries."""

from touchline.schema import RATING_IDS, VERDICT_KEY

PROFILE_KEY_COLUMNS = "player_id, position_id, potential_label"
VERDICT_JOIN_CONDITION = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM v.{name}" for name in VERDICT_KEY
)

LINE_EXPR = r"regexp_replace(line_text, '\r$', '')"


def parse_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields (null if missing), or yields null on an unclosed quote."""
    return f"""
    CASE WHEN len(string_split({line}, '"')) % 2 = 1 THEN [
        CASE WHEN text NOT IN ('', 'NA', 'NaN') THEN text END
        FOR text IN [
            CASE WHEN regexp_full_match(field, '("[^"]*")+') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all({line} || ';', '((?:[^;"]|"[^"]*")*);', 1)
        ]
    ] END"""


def is_bigint(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a valid 64-bit integer."""
    return f"(regexp_full_match({expr}, ' *[+-]?[0-9]+ *') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def is_decimal(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a finite decimal number."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def _build_delivered_ctes(
    entity: str, id_cols: tuple[str, ...], last_column: str, last_is_valid: str
) -> str:
    valid_ids = " AND ".join(
        f"(f[{i}] IS NULL OR {is_bigint(f'f[{i}]')})"
        for i in range(1, len(id_cols) + 1)
    )
    typed_ids = ", ".join(
        f"try_cast(f[{i}] AS BIGINT) AS {name}"
        for i, name in enumerate(id_cols, start=1)
    )
    return f"""
checked_{entity}s AS (
    SELECT *, CASE WHEN line_no = 1 OR line = '' THEN 'skipped'
                   WHEN len(f) IS DISTINCT FROM {len(id_cols) + 1} THEN 'bad_fields'
                   WHEN {valid_ids} AND {last_is_valid} THEN 'accepted'
                   ELSE 'bad_number' END AS status
    FROM (SELECT *, '{entity}_lines' AS source_table, {parse_fields("line")} AS f
          FROM (SELECT *, {LINE_EXPR} AS line FROM {entity}_lines))
), delivered_{entity}s AS (
    SELECT file_name, line_no, {typed_ids}, {last_column} FROM checked_{entity}s WHERE status = 'accepted'
)"""


DELIVERED_RATINGS = _build_delivered_ctes(
    "rating",
    RATING_IDS,
    "try_cast(f[8] AS DOUBLE) AS attribute_value",
    f"(f[8] IS NULL OR {is_decimal('f[8]')})",
)
DELIVERED_VERDICTS = _build_delivered_ctes(
    "verdict", VERDICT_KEY, "f[5] AS potential_label", "true"
)


def build_profile_ctes(ratings: str, verdicts: str) -> str:
    """Build the profile CTEs, including ``labelled``, ``points``, ``means``, ``profiles`` and ``scaling``."""
    return f"""
labelled AS (
    SELECT r.*, v.potential_label FROM {ratings} r LEFT JOIN {verdicts} v ON {VERDICT_JOIN_CONDITION}
), points AS (
    SELECT *, (potential_label = 'highlighted')::INT AS target FROM labelled
    WHERE potential_label IN ('average', 'highlighted') AND isfinite(attribute_value)
      AND player_id IS NOT NULL AND attribute_id IS NOT NULL AND position_id <> 1
), means AS (
    SELECT {PROFILE_KEY_COLUMNS}, target, attribute_id, count(*) AS value_count, sum(attribute_value) / count(*) AS mean_value
    FROM points GROUP BY ALL
), profiles AS (
    SELECT {PROFILE_KEY_COLUMNS}, target, sum(attribute_value) / count(*) AS overall FROM points GROUP BY ALL
), scaling AS (
    SELECT attribute_id, count(*) AS profiles, avg(mean_value) AS centre,
           CASE WHEN min(mean_value) = max(mean_value) THEN 1 ELSE stddev_pop(mean_value) END AS scale
    FROM means GROUP BY ALL
), cells AS (
    SELECT {PROFILE_KEY_COLUMNS}, target, attribute_id, mean_value, coalesce((mean_value - centre) / scale, 0) AS z_score
    FROM (SELECT *, unnest((SELECT list(attribute_id) FROM scaling)) AS attribute_id FROM profiles)
    JOIN scaling USING (attribute_id) LEFT JOIN means USING ({PROFILE_KEY_COLUMNS}, target, attribute_id)
), vectors AS (
    SELECT {PROFILE_KEY_COLUMNS}, target, list_prepend(position_id::DOUBLE, list(z_score ORDER BY attribute_id)) AS features
    FROM cells GROUP BY {PROFILE_KEY_COLUMNS}, target
)"""


PROFILES = build_profile_ctes("ratings", "verdicts")

FOLDS = f"""{PROFILES}, dealt AS (
    SELECT *, row_number() OVER (
        ORDER BY potential_label <> (SELECT potential_label FROM profiles ORDER BY {PROFILE_KEY_COLUMNS} LIMIT 1), {PROFILE_KEY_COLUMNS}
    ) - 1 AS number FROM profiles
), folds AS (
    SELECT {PROFILE_KEY_COLUMNS}, target, fold::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY number) AS turn FROM dealt)
    JOIN (SELECT target, number % 10 AS fold, row_number() OVER (PARTITION BY target ORDER BY number % 10) AS turn
          FROM dealt) USING (target, turn)
)"""


def build_roc_auc_query(predictions: str, groups: str) -> str:
    """Build a query for the class counts and rank-sum ROC AUC per group of ``predictions``."""
    return f"""
    SELECT {groups}, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives,
           (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2 AS mid_rank FROM {predictions})
    GROUP BY {groups}"""


def build_confusion_query(predictions: str, groups: str) -> str:
    """Build a query for the confusion matrix and derived metrics per group of ``predictions``."""
    return f"""
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT {groups}, sum(prediction * target)::BIGINT AS tp, sum(prediction * (1 - target))::BIGINT AS fp,
                 sum((1 - prediction) * target)::BIGINT AS fn, sum((1 - prediction) * (1 - target))::BIGINT AS tn
          FROM {predictions} GROUP BY ALL)"""
