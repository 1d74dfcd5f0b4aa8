"""Reports over offers, scores and the submission template.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the data
folder and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import metrics, windows
from grouprank.plans import common
from grouprank.sources import model_scores, read_table, scan_offers as _scan_offers, scan_row_keys as _scan_row_keys

RANKED_MODEL = "ranker_v1"
SECOND_MODEL = "ranker_v2"


def scan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranker's 36 columns of the train offers, one row per offer, values as stored."""
    return _scan_offers(spark, data_dir, common.TRAIN)


SCAN_OFFERS_SQL = f"WITH {common.DEDUP_TRAIN_SQL} SELECT {', '.join(P.SCAN_COLUMNS)} FROM o"


def scan_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id, ranker_id`` of every test offer a ranking must cover."""
    return _scan_row_keys(spark, data_dir, common.TEST)


SCAN_ROW_KEYS_SQL = "SELECT Id, ranker_id FROM test_offers"


def group_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers per train session and whether it is too small (< 11) for the metric."""
    return metrics.group_size_audit(common.train_raw(spark, data_dir))


GROUP_SIZE_AUDIT_SQL = """
SELECT ranker_id, count(DISTINCT Id) AS offers, count(DISTINCT Id) < 11 AS small
FROM train_offers GROUP BY ranker_id
"""


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train offer with the number of distinct offers of its session."""
    offers = common.train_sessions(spark, data_dir)
    return offers.select(P.ID, P.GROUP, windows.group_size_expr().cast("long").alias("group_size"))


GROUP_SIZE_SQL = f"""
WITH {common.DEDUP_TRAIN_SQL}
SELECT Id, ranker_id, count(Id) OVER (PARTITION BY ranker_id) AS group_size FROM o
"""


def _train_scored(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    offers = common.train_sessions(spark, data_dir).select(P.ID, P.GROUP, P.LABEL)
    return offers.join(model_scores(spark, data_dir, model), P.ID, "left")


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train offers ranked within their session by the second model's score, best first."""
    scored = _train_scored(spark, data_dir, SECOND_MODEL)
    return scored.select(P.ID, P.GROUP, "score", windows.rank_by_score_expr("score").alias("predicted_rank"))


def _ranked_sql(model: str) -> str:
    return f"""
r AS (
  SELECT o.Id, o.ranker_id, o.selected, s.score,
         CAST(row_number() OVER (PARTITION BY o.ranker_id ORDER BY s.score DESC NULLS LAST, o.Id) AS INTEGER) AS rk
  FROM o LEFT JOIN s ON s.Id = o.Id AND s.model = '{model}'
)"""


RANK_BY_SCORE_SQL = f"""
WITH {common.DEDUP_TRAIN_SQL}, {common.DEDUP_SCORES_SQL}, {_ranked_sql(SECOND_MODEL)}
SELECT Id, ranker_id, score, rk AS predicted_rank FROM r
"""


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """HitRate@K for K = 1..10 of the first model's ranking of train sessions."""
    scored = _train_scored(spark, data_dir, RANKED_MODEL)
    ranked = scored.withColumn("predicted_rank", windows.rank_by_score_expr("score"))
    return metrics.hit_rate_curve(ranked, ks=range(1, 11))


_HIT_SQL = """
g AS (SELECT ranker_id, count(*) AS n, arg_min(rk, Id) FILTER (WHERE selected = 1) AS hr FROM r GROUP BY ranker_id),
e AS (SELECT * FROM g WHERE n > 10)"""

HIT_RATE_AT_K_SQL = f"""
WITH {common.DEDUP_TRAIN_SQL}, {common.DEDUP_SCORES_SQL}, {_ranked_sql(RANKED_MODEL)}, {_HIT_SQL},
c AS (SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM e) AS eligible_sessions,
             (SELECT count(*) FROM e WHERE hr <= k) AS hits FROM range(1, 11) t(k))
SELECT k, eligible_sessions, hits,
       CASE WHEN eligible_sessions > 0 THEN hits / eligible_sessions ELSE 0.0 END AS hit_rate FROM c
"""


def hit_rate_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """HitRate@3 of every model that scores train offers, from its raw scores.

    Each offer is repeated for each model, as offers that a model does not
    score rank last; one join and one pass then serve all models.
    """
    offers = common.train(spark, data_dir).select(P.ID, P.GROUP, P.LABEL)
    scores = read_table(spark, data_dir, common.SCORES).select(P.ID, "model", "score")
    models = [r[0] for r in scores.join(offers.select(P.ID), P.ID, "left_semi").select("model").distinct().collect()]
    named = offers.withColumn("model", F.explode(F.array(*map(F.lit, sorted(models))).cast("array<string>")))
    scored = named.join(scores.dropDuplicates([P.ID, "model"]), [P.ID, "model"], "left")
    return metrics.hit_rate_from_scores(scored, by=["model"])


HIT_RATE_FROM_SCORES_SQL = f"""
WITH {common.DEDUP_TRAIN_SQL}, {common.DEDUP_SCORES_SQL},
m AS (SELECT DISTINCT s.model FROM s JOIN o USING (Id)),
r AS (
  SELECT m.model, o.Id, o.ranker_id, o.selected,
         row_number() OVER (PARTITION BY m.model, o.ranker_id ORDER BY s.score DESC NULLS LAST, o.Id) AS rk
  FROM m CROSS JOIN o LEFT JOIN s ON s.Id = o.Id AND s.model = m.model
),
g AS (SELECT model, ranker_id, count(*) AS n, arg_min(rk, Id) FILTER (WHERE selected = 1) AS hr
      FROM r GROUP BY model, ranker_id),
c AS (SELECT model, count(*) AS eligible_sessions, count(*) FILTER (WHERE hr <= 3) AS hits
      FROM g WHERE n > 10 GROUP BY model)
SELECT m.model, coalesce(c.eligible_sessions, 0) AS eligible_sessions, coalesce(c.hits, 0) AS hits,
       CASE WHEN coalesce(c.eligible_sessions, 0) > 0 THEN c.hits / c.eligible_sessions ELSE 0.0 END AS hit_rate
FROM m LEFT JOIN c USING (model)
"""


CHEAPEST_FIRST = "cheapest_first"


def even_split_chance(a: int, b: int) -> float:
    """The chance that ``a + b`` tosses of a fair coin split at least as unevenly, in either direction."""
    n, k = a + b, min(a, b)
    if a == b:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    total = 0.0
    while k >= 0 and term > total * 1e-18:
        total += term
        term *= k / (n - k + 1)
        k -= 1
    return min(1.0, 2 * total)


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of rankings of the train sessions: where one hits and the other misses, and whether chance explains it.

    The rankings are those of every model that scores train offers, and cheapest
    first. Only counts per pair of rankings reach the driver.
    """
    offers = common.train(spark, data_dir).select(P.ID, P.GROUP, P.LABEL, F.nanvl("totalPrice", F.lit(None)).alias("price"))
    scores = read_table(spark, data_dir, common.SCORES).select(P.ID, "model", F.nanvl("score", F.lit(None)).alias("score"))
    scores = scores.dropDuplicates([P.ID, "model"])
    models = sorted(r[0] for r in scores.join(offers.select(P.ID), P.ID, "left_semi").select("model").distinct().collect())
    named = offers.withColumn("model", F.explode(F.array(*map(F.lit, [*models, CHEAPEST_FIRST]))))
    scored = named.join(scores, [P.ID, "model"], "left")
    scored = scored.withColumn("score", F.when(F.col("model") == CHEAPEST_FIRST, -F.col("price")).otherwise(F.col("score")))
    hits = metrics.hit_rate_from_scores(scored, by=["model", P.GROUP]).where("eligible_sessions = 1").select(P.GROUP, "model", (F.col("hits") == 1).alias("hit"))
    pairs = hits.select(P.GROUP, F.col("model").alias("a"), F.col("hit").alias("hit_a")).join(hits, P.GROUP).where("a < model")
    counts = {(r["a"], r["model"]): r for r in pairs.groupBy("a", "model").agg(
        F.count_if(F.expr("hit_a and hit")).alias("both"), F.count_if(F.expr("hit_a and not hit")).alias("only_a"),
        F.count_if(F.expr("hit and not hit_a")).alias("only_b"), F.count_if(F.expr("not hit and not hit_a")).alias("neither"),
    ).collect()}
    rows = []
    for pair in combinations(sorted([*models, CHEAPEST_FIRST]), 2):
        found = counts[pair][2:] if pair in counts else (0, 0, 0, 0)
        rows.append((*pair, *found, even_split_chance(found[1], found[2])))
    return spark.createDataFrame(
        rows, "ranking_a string, ranking_b string, both_hit long, only_a long, only_b long, neither long, p_value double"
    )


def cheapest_first_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HitRate@3 of ranking each train session cheapest first (NULL prices last, ties by Id)."""
    offers = common.train_sessions(spark, data_dir).select(P.ID, P.GROUP, P.LABEL, "totalPrice")
    ranked = offers.withColumn("predicted_rank", windows.ascending_rank_expr("totalPrice"))
    return metrics.hit_rate_at_k(ranked)


CHEAPEST_FIRST_HIT_RATE_SQL = f"""
WITH {common.DEDUP_TRAIN_SQL},
r AS (SELECT Id, ranker_id, selected,
             row_number() OVER (PARTITION BY ranker_id ORDER BY totalPrice ASC NULLS LAST, Id) AS rk FROM o),
{_HIT_SQL}
SELECT count(*) AS eligible_sessions, count(*) FILTER (WHERE hr <= 3) AS hits,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hr <= 3) / count(*) ELSE 0.0 END AS hit_rate
FROM e
"""


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test offer's first-model score next to its keys (NULL when missing)."""
    keys = _scan_row_keys(spark, data_dir, common.TEST)
    return keys.join(model_scores(spark, data_dir, RANKED_MODEL), P.ID, "left").select(P.ID, P.GROUP, "score")


ATTACH_SCORES_SQL = f"""
WITH {common.DEDUP_SCORES_SQL}
SELECT t.Id, t.ranker_id, s.score FROM test_offers t LEFT JOIN s ON s.Id = t.Id AND s.model = '{RANKED_MODEL}'
"""


def check_rank_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template session: whether its ranks are exactly 1..N."""
    return metrics.check_rank_permutation(read_table(spark, data_dir, common.TEMPLATE))


CHECK_RANK_PERMUTATION_SQL = """
SELECT ranker_id, count(*) AS rows,
       coalesce(count(selected) = count(*) AND min(selected) = 1 AND max(selected) = count(*)
                AND count(DISTINCT selected) = count(*), false) AS is_permutation
FROM submission_template GROUP BY ranker_id
"""


def check_submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id, ranker_id, problem`` for every mismatch between the template and the test offers."""
    template = read_table(spark, data_dir, common.TEMPLATE)
    tests = _scan_row_keys(spark, data_dir, common.TEST).select(P.ID, F.col(P.GROUP).alias("_test_group"))
    per_id = template.groupBy(P.ID).agg(
        F.count(F.lit(1)).alias("_n"), F.min(P.GROUP).alias("_lo"), F.max(P.GROUP).alias("_hi")
    )
    both = per_id.join(tests, P.ID, "full_outer")
    lo, hi, tg = F.col("_lo"), F.col("_hi"), F.col("_test_group")
    problems = F.array_compact(
        F.array(
            F.when(lo.isNull(), F.struct(tg.alias(P.GROUP), F.lit("missing_in_template").alias("problem"))),
            F.when(tg.isNull(), F.struct(lo.alias(P.GROUP), F.lit("unknown_offer").alias("problem"))),
            F.when(
                tg.isNotNull() & lo.isNotNull() & ((lo != tg) | (hi != tg)),
                F.struct(F.when(lo != tg, lo).otherwise(hi).alias(P.GROUP), F.lit("session_mismatch").alias("problem")),
            ),
            F.when(F.col("_n") > 1, F.struct(lo.alias(P.GROUP), F.lit("repeated_row").alias("problem"))),
        )
    )
    return both.select(P.ID, F.inline(problems))


CHECK_SUBMISSION_COVERAGE_SQL = """
WITH t AS (SELECT Id, ranker_id FROM test_offers),
m AS (SELECT Id, count(*) AS n, min(ranker_id) AS lo, max(ranker_id) AS hi FROM submission_template GROUP BY Id)
SELECT t.Id, t.ranker_id, 'missing_in_template' AS problem FROM t WHERE t.Id NOT IN (SELECT Id FROM m)
UNION ALL SELECT m.Id, m.lo, 'unknown_offer' FROM m WHERE m.Id NOT IN (SELECT Id FROM t)
UNION ALL SELECT m.Id, CASE WHEN m.lo <> t.ranker_id THEN m.lo ELSE m.hi END, 'session_mismatch'
          FROM m JOIN t USING (Id) WHERE m.lo <> t.ranker_id OR m.hi <> t.ranker_id
UNION ALL SELECT Id, lo, 'repeated_row' FROM m WHERE n > 1
"""


def required_column_report(df: DataFrame, required: list[str] = P.REQUIRED_COLUMNS) -> DataFrame:
    """``column, present, null_rows`` over the stored rows (NaN is not NULL here)."""
    present = [c for c in required if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(present)]) if present else df.limit(1).select(F.lit(0).alias("_"))
    structs = []
    for c in required:
        if c in present:
            val = F.col(f"n{present.index(c)}").cast("long")
        else:
            val = F.lit(None).cast("long")
        structs.append(F.struct(F.lit(c).alias("column"), F.lit(c in present).alias("present"), val.alias("null_rows")))
    return counts.select(F.inline(F.array(*structs)))


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the train offers have every column the feature jobs read unguarded, with null counts."""
    return required_column_report(common.train_raw(spark, data_dir))


VALIDATE_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, true AS present, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows FROM train_offers"
    for c in P.REQUIRED_COLUMNS
)
