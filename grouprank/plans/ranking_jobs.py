"""Model and output jobs: ranker training, grouped CV reports, rankings written to files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import choice_ranker as ranker
from grouprank.operators import metrics, windows
from grouprank.operators.lambdarank import HitRateEvaluator
from grouprank.operators.sampling import assign_folds, global_index, holdout_by_key_suffix, sample_groups
from grouprank.operators.schema import validate_required
from grouprank.operators.temporal import holiday_date_set
from grouprank.plans import common
from grouprank.plans.offer_matrix import OfferMatrix
from grouprank.plans.reports import RANKED_MODEL
from grouprank.session import cut_lineage, output_dir, run_dir, stored_by
from grouprank.sources import (
    holiday_dates,
    model_scores,
    read_ranking_csv,
    read_ranking_parquet,
    scan_row_keys,
    write_ranking_csv as _write_csv,
    write_ranking_parquet as _write_parquet,
)


ROWS_AT_ONCE = 16_000_000  # rows of all rankers that are learned at the same time


def ranker_v1_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test offers ranked within their session by the first model's score."""
    keys = scan_row_keys(spark, data_dir, common.TEST)
    scored = keys.join(model_scores(spark, data_dir, RANKED_MODEL), P.ID, "left")
    return scored.select(P.ID, P.GROUP, windows.rank_by_score_expr("score").alias(P.LABEL))


WRITE_RANKING_SQL = f"""
WITH {common.DEDUP_SCORES_SQL}
SELECT t.Id, t.ranker_id,
       CAST(row_number() OVER (PARTITION BY t.ranker_id ORDER BY s.score DESC NULLS LAST, t.Id) AS INTEGER) AS selected
FROM test_offers t LEFT JOIN s ON s.Id = t.Id AND s.model = '{RANKED_MODEL}'
"""


def write_ranking_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first model's ranking of test offers as Parquet; return the rows read back."""
    path = output_dir(spark, "ranking-parquet")
    _write_parquet(ranker_v1_ranking(spark, data_dir), path)
    return read_ranking_parquet(spark, path)


def write_ranking_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same ranking as CSV with a header line; return the rows read back."""
    path = output_dir(spark, "ranking-csv")
    _write_csv(ranker_v1_ranking(spark, data_dir), path)
    return read_ranking_csv(spark, path)


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the sessions outside the holdout and score the offers of the holdout.

    The holdout is the sessions whose key ends in 0, 1 or 2; its labels are never read.
    """
    table = ranker.prepared(common.train_sessions(spark, data_dir))
    model = ranker.OfferRanker().fit(table.where(~holdout_by_key_suffix()))
    return model.transform(table.where(holdout_by_key_suffix())).select(P.ID, P.GROUP, "score")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """``round, hit_rate, kept``: validation HitRate@3 after each round, until 50 rounds bring nothing better.

    The model keeps the rounds up to the best one.
    """
    table = ranker.prepared(common.train_sessions(spark, data_dir))
    learner = ranker.OfferRanker(rounds=200, patience=50, trees=1, depth=4)
    model, history = learner.fit_with_history(table)
    kept = len(model.stages[-2].trees)
    return spark.createDataFrame([(n, rate, n <= kept) for n, rate in enumerate(history, 1)], "round int, hit_rate double, kept boolean")


@dataclass
class CrossValidation:
    """Fold models with the table they learned from; ``scored`` has each offer's score by the model that did not see it."""

    models: list[PipelineModel]
    scored: DataFrame


def in_folds(table: DataFrame) -> DataFrame:
    """Ranker features with ``fold``, stored once by session; a session is in one fold.

    Finding the folds reads only the keys of ``table``, so it need not be stored before.
    """
    return stored_by(table.join(assign_folds(table), P.GROUP), P.GROUP)


def fits_at_once(table: DataFrame) -> int:
    """How many rankers to learn from ``table`` side by side.

    A fit keeps about 100 bytes a row in memory and, beyond that, on disk. Fits of
    small tables share the cores; folds of a very large table follow one another
    and need room for one.
    """
    return max(1, min(P.N_FOLDS, ROWS_AT_ONCE // max(1, table.count())))


def fold_models(table: DataFrame, learner: ranker.OfferRanker | None = None) -> list[PipelineModel]:
    """One model per fold, learned from the other folds, as many at the same time as ``fits_at_once`` allows."""
    learner = learner or ranker.OfferRanker()
    fit = inheritable_thread_target(table.sparkSession)(lambda fold: learner.fit(table.where(F.col("fold") != fold)))
    with ThreadPool(fits_at_once(table)) as pool:
        return pool.map(fit, range(P.N_FOLDS))


def cross_validate(table: DataFrame, learner: ranker.OfferRanker | None = None) -> CrossValidation:
    """Fold models learned from ranker features, and the offers of each fold scored by the model that did not see them."""
    table = in_folds(table)
    models = fold_models(table, learner)
    scored = [model.transform(table.where(F.col("fold") == fold)) for fold, model in enumerate(models)]
    keys = [P.ID, P.GROUP, P.LABEL, "fold", "score"]
    return CrossValidation(models, reduce(DataFrame.unionByName, [rows.select(keys) for rows in scored]))


def fold_report(scored: DataFrame) -> DataFrame:
    """``split, eligible_sessions, hit_rate``: HitRate@3 of each fold, their mean and the pooled value.

    All folds are listed; a fold without eligible sessions has a rate of 0.
    """
    found = metrics.hit_rate_from_scores(scored, by=["fold"])
    folds = cut_lineage(scored.sparkSession.range(P.N_FOLDS).withColumnRenamed("id", "fold").join(found, "fold", "left").fillna(0))
    each = folds.select(F.concat(F.lit("fold_"), F.col("fold") + 1).alias("split"), "eligible_sessions", "hit_rate")
    total, hits = F.sum("eligible_sessions"), F.sum("hits")
    mean = folds.agg(F.lit("mean").alias("split"), total.alias("eligible_sessions"), F.avg("hit_rate").alias("hit_rate"))
    rate = F.coalesce(F.try_divide(hits, total), F.lit(0.0))
    pooled = folds.agg(F.lit("pooled").alias("split"), total.alias("eligible_sessions"), rate.alias("hit_rate"))
    return each.unionByName(mean).unionByName(pooled)


def ensemble_scores(models: list[PipelineModel], table: DataFrame) -> DataFrame:
    """``Id, ranker_id, score``: the mean of the fold models' scores of offers with their features."""
    names = [f"score_{fold}" for fold in range(len(models))]
    for name, model in zip(names, models):
        table = model.transform(table).withColumnRenamed("score", name).drop(*ranker.LEARNED_COLUMNS)
    return table.select(P.ID, P.GROUP, (sum(map(F.col, names)) / len(names)).alias("score"))


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train offer scored by the fold model that did not see its session."""
    return cross_validate(ranker.ranker_features(common.train_sessions(spark, data_dir))).scored.select(P.ID, P.GROUP, "fold", "score")


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """HitRate@3 of each held-out fold, their mean and the pooled value."""
    return fold_report(cross_validate(ranker.ranker_features(common.train_sessions(spark, data_dir))).scored)


def fold_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test offers scored by the mean of the fold models and ranked within their session."""
    models = cross_validate(ranker.ranker_features(common.train_sessions(spark, data_dir))).models
    scores = ensemble_scores(models, ranker.prepared(common.test(spark, data_dir)))
    return scores.withColumn("rank", windows.rank_by_score_expr("score"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loss reduction of all splits on each feature, per fold model and on average."""
    gains = [ranker.feature_gains(model) for model in cross_validate(ranker.ranker_features(common.train_sessions(spark, data_dir))).models]
    rows = [(name, *(each[name] for each in gains), sum(each[name] for each in gains) / len(gains)) for name in gains[0]]
    folds = ", ".join(f"fold_{fold + 1} double" for fold in range(len(gains)))
    return spark.createDataFrame(rows, f"feature string, {folds}, average double")


def with_shuffled_features(
    table: DataFrame, features: list[str], seed: int = P.SAMPLE_SEED, finished: Callable[[DataFrame], DataFrame] = cut_lineage
) -> DataFrame:
    """Each offer as it is and once per feature, with that feature's value from another offer of its fold.

    ``shuffled`` names the feature, empty for the offer as it is. Each offer has
    one donor for all features: the offers of a fold are numbered in two seeded
    orders and joined on the number, so that every value is used exactly once.
    ``finished`` stores the offers with their donors; the copies are never stored.
    """
    order = lambda n: [F.asc("fold"), F.asc(F.xxhash64(F.lit(seed + n), P.ID)), F.asc(P.ID)]
    places = global_index(table.select(P.ID, "fold"), order(0), "place").select(P.ID, "place")
    donors = global_index(table.select(P.ID, "fold", *features), order(1), "place").select("place", F.struct(*features).alias("donor"))
    rows = finished(table.join(places.join(donors, "place").drop("place"), P.ID))
    rows = rows.withColumn("shuffled", F.explode(F.array(*map(F.lit, ["", *features]))))
    return rows.withColumns({c: F.when(F.col("shuffled") == c, F.col(f"donor.{c}")).otherwise(F.col(c)) for c in features}).drop("donor")


def shuffled_hits(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``shuffled, eligible_sessions, hits`` of one fold; the copies of offers stay in the tasks that hold their sessions."""
    scored = model.transform(rows).select(P.ID, P.GROUP, P.LABEL, "shuffled", "score")
    return metrics.hit_rate_from_scores(scored, by=["shuffled"]).drop("hit_rate")


def find_uninformative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out HitRate@3 that each feature is worth: the share of sessions missed once its values are shuffled.

    Features without a loss, or with a negative one, can be dropped.
    """
    table = in_folds(ranker.ranker_features(common.train_sessions(spark, data_dir)))
    features = [c for c in table.columns if c not in (P.ID, P.GROUP, P.LABEL, "fold")]
    models = fold_models(table)
    rows = with_shuffled_features(table, features, finished=lambda offers: stored_by(offers.repartition(P.GROUP), P.GROUP))
    hits = [shuffled_hits(model, rows.where(F.col("fold") == fold)) for fold, model in enumerate(models)]
    found = cut_lineage(reduce(DataFrame.unionByName, hits).groupBy("shuffled").agg(F.sum("eligible_sessions").alias("eligible_sessions"), F.sum("hits").alias("hits")))
    whole = found.where("shuffled = ''").select("hits")
    each = found.where("shuffled <> ''").select(F.col("shuffled").alias("feature"), "eligible_sessions", F.col("hits").alias("shuffled_hits"))
    loss = F.coalesce(F.try_divide(F.col("hits") - F.col("shuffled_hits"), F.col("eligible_sessions")), F.lit(0.0))
    return each.join(F.broadcast(whole)).select("feature", "eligible_sessions", "hits", "shuffled_hits", loss.alias("loss"))


def cross_validate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: the held-out HitRate@3, the mean score of test offers and the total split gain of each feature."""
    cv = cross_validate(ranker.ranker_features(common.train_sessions(spark, data_dir)))
    test = ranker.prepared(common.test(spark, data_dir))
    rows = [(fold, model.transform(test).agg(F.avg("score")).first()[0], ranker.feature_gains(model)) for fold, model in enumerate(cv.models)]
    details = spark.createDataFrame(rows, "fold int, mean_test_score double, importance map<string,double>")
    return details.join(metrics.hit_rate_from_scores(cv.scored, by=["fold"]).drop("hits"), "fold", "left").fillna(0, ["eligible_sessions", "hit_rate"])


def tune_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the ranker by HitRate@3 over the same five folds; a ranker of the best one is saved.

    The ranker of the best setting learns from all train sessions.
    """
    table, learner, evaluator = in_folds(ranker.ranker_features(common.train_sessions(spark, data_dir))), ranker.OfferRanker(), HitRateEvaluator()
    settings = [{learner.rounds: rounds, learner.depth: depth} for rounds, depth in ((1, 4), (4, 3), (4, 6))]
    search = CrossValidator(
        estimator=learner, estimatorParamMaps=settings, evaluator=evaluator, numFolds=P.N_FOLDS, foldCol="fold", parallelism=min(len(settings), fits_at_once(table)),
        collectSubModels=True,
    )
    found = search.fit(table)
    found.bestModel.write().save(run_dir(spark, "tuned-ranker"))
    best = max(range(len(settings)), key=lambda n: (found.avgMetrics[n], -n))
    rows = []
    for n, setting in enumerate(settings):
        scored = [models[n].transform(table.where(F.col("fold") == fold)).select(P.ID, P.GROUP, P.LABEL, "fold", "score") for fold, models in enumerate(found.subModels)]
        counts = {row["fold"]: row for row in evaluator.counts(reduce(DataFrame.unionByName, scored), by=["fold"]).collect()}
        rates = [counts[fold]["hit_rate"] for fold in range(P.N_FOLDS)]
        totals = [sum(row[name] for row in counts.values()) for name in ("eligible_sessions", "hits")]
        name = ", ".join(f"{param.name}={value}" for param, value in setting.items())
        rows.append((name, *rates, sum(rates) / len(rates), *totals, n == best))
    folds = ", ".join(f"fold_{fold + 1} double" for fold in range(P.N_FOLDS))
    return spark.createDataFrame(rows, f"setting string, {folds}, mean_hit_rate double, eligible_sessions long, hits long, best boolean")


def rank_with_saved_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test offers scored and ranked by a ranker that was saved with its feature preparation, and loaded again."""
    path = run_dir(spark, "saved-ranker")
    matrix, table = offer_matrix(spark, data_dir).fit_transform(common.train_sessions(spark, data_dir))
    PipelineModel([matrix, *ranker.OfferRanker(inputCols=matrix.features).fit(table).stages]).write().save(path)
    scored = PipelineModel.load(path).transform(common.test(spark, data_dir))
    return scored.select(P.ID, P.GROUP, "score", windows.rank_by_score_expr("score").alias("rank"))


def offer_matrix(spark: SparkSession, data_dir: str) -> OfferMatrix:
    """The feature preparation with the public holidays of the data folder."""
    return OfferMatrix(holidays=[day.isoformat() for day in holiday_date_set(holiday_dates(spark, data_dir))])


def rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every test offer with a ranker learned from half of the train sessions.

    All features come from the matrix that was learned on the sampled sessions.
    Five fold models score the offers; the ranking is written as Parquet and
    CSV, and the fold report beside them. Returns the Parquet rows.
    """
    for name in (common.TRAIN, common.TEST):
        validate_required(common.read_table(spark, data_dir, name))
    template = common.read_table(spark, data_dir, common.TEMPLATE).select(P.ID, P.GROUP)
    matrix, table = offer_matrix(spark, data_dir).fit_transform(sample_groups(common.train_sessions(spark, data_dir)))
    cv = cross_validate(table, ranker.OfferRanker(inputCols=matrix.features))
    fold_report(cv.scored).write.mode("overwrite").parquet(output_dir(spark, "rank-offers-report"))
    scores = template.join(ensemble_scores(cv.models, cut_lineage(matrix.transform(common.test(spark, data_dir)))).select(P.ID, "score"), P.ID, "left")
    ranks = scores.select(P.ID, P.GROUP, windows.rank_by_score_expr("score").alias(P.LABEL))
    path = output_dir(spark, "rank-offers-parquet")
    _write_parquet(ranks, path)
    _write_csv(read_ranking_parquet(spark, path), output_dir(spark, "rank-offers-csv"))
    return read_ranking_parquet(spark, path)
