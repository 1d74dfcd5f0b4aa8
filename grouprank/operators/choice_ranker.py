"""A ranker of offers within sessions, learned from the offers that travellers chose.

Features compare an offer with the others of its session (price and duration
ranks, gaps to the cheapest and quickest) or describe it alone. What is learned
from train offers is a ``PipelineModel``, so a saved ranker scores new sessions
without them.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.operators import encode, windows
from grouprank.operators import features as FT
from grouprank.operators.choice_weights import choice_features, fit_choice_weights
from grouprank.operators.lambdarank import LambdaRanker, split_gains
from grouprank.operators.schema import validate_required
from grouprank.session import stored_by

OWN = [
    "price_per_tax", "total_fees", "fee_rate", "baggage_total", "avg_cabin_class", "total_segments", "is_one_way", "both_direct",
    "is_direct_leg0", "is_compliant", "ff_matches_carrier", "is_major_carrier", "total_duration", "departure_hour",
]
COMPARED = [f"{name}_{how}" for name in ("price", "duration", "fees") for how in ("pct_rank", "over_least")] + ["price_rank", "group_size"]
# What the choice model weighs, and what it takes for a missing value: a prohibitive price, a long trip.
WEIGHED = {"log_price": 20.0, "hours": 10.0, "direct": 0.0, "compliant": 0.0, "baggage": 0.0}
CARRIER, CARRIERS = "carrier", 30  # the most frequent carriers are told apart, all others count as one
CARRIER_INDEX, UTILITY, CORRECTION, VALIDATION = "carrier_index", "utility", "correction", "validation"
FEATURES = [*OWN, *COMPARED]
LEARNED_COLUMNS = [UTILITY, CARRIER_INDEX, "features", CORRECTION]  # what a ranker adds beside the score


def _own(columns: dict[str, str]) -> dict[str, Column]:
    """What an offer is without its session."""
    blocks = FT.merge(*(block(columns) for block in (
        FT.price_features, FT.fee_features, FT.baggage_total, FT.row_mean, FT.segment_counts, FT.trip_shape, FT.direct_flags,
        FT.policy_flag, FT.loyalty_match, FT.membership_flags, FT.duration_totals,
    )))
    blocks["departure_hour"] = F.substring("legs0_departureAt", 12, 2).try_cast("double")
    return {name: blocks[name] for name in OWN}


def _compared() -> dict[str, Column]:
    """Where an offer stands among those of its session."""
    out = {}
    for name, value in (("price", "totalPrice"), ("duration", "total_duration"), ("fees", "total_fees")):
        least = F.min(value).over(Window.partitionBy(P.GROUP))
        out[f"{name}_pct_rank"] = windows.pct_rank_expr(value)
        out[f"{name}_over_least"] = F.try_divide(F.col(value), least + 1)
    out["price_rank"] = windows.average_rank_expr("totalPrice")
    out["group_size"] = windows.group_size_expr()
    return out


def ranker_features(offers: DataFrame) -> DataFrame:
    """``Id``, session, label if present and all that a ranker reads, from the offers of whole sessions.

    ``offers`` has one row per offer. Missing and non-finite values become -1,
    but stay null in the columns of the choice model.
    """
    validate_required(offers)
    keys = [P.ID, P.GROUP] + [P.LABEL] * (P.LABEL in offers.columns)
    price = F.when(F.abs(F.col("totalPrice")) < float("inf"), F.col("totalPrice")).alias("totalPrice")
    own = [value.alias(name) for name, value in _own(dict(offers.dtypes)).items()]
    weighed = [value.alias(name) for name, value in choice_features().items()]
    table = offers.select(*keys, F.col(P.OUTBOUND_CARRIER).alias(CARRIER), price, *own, *weighed)
    table = table.withColumns(_compared())
    finite = [F.when(F.abs(F.col(n).cast("double")) < float("inf"), F.col(n).cast("double")).otherwise(-1.0).alias(n) for n in OWN + COMPARED]
    return table.select(*keys, CARRIER, *WEIGHED, *finite)


def prepared(offers: DataFrame) -> DataFrame:
    """The features, written once by session so that every fit reads a finished table and shuffles no rows."""
    return stored_by(ranker_features(offers), P.GROUP)


class OfferRanker(LambdaRanker):
    """Learns to rank offers from ``ranker_features``, or from other numeric columns without nulls that ``inputCols`` names.

    A conditional logit model of what travellers weigh gives the first score,
    which boosted trees correct. The result is a ``PipelineModel`` of Spark's own
    stages: it saves and loads with all that was learned, and needs nothing but
    the features of the offers to score. An eighth of the sessions decides when
    to stop.
    """

    inputCols = Param(Params._dummy(), "inputCols", "features that the trees read beside the choice model's score and the carrier", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, rounds=8, patience=3, trees=10, rate=0.1, depth=5, smallestLeaf=20, seed=42, inputCols=FEATURES):
        kwargs = self._input_kwargs
        super().__init__(baseCol=UTILITY, validationCol=VALIDATION, predictionCol=CORRECTION, bins=CARRIERS + 2)
        self._setDefault(rounds=8, patience=3, trees=10, rate=0.1, depth=5, smallestLeaf=20, inputCols=FEATURES)
        self._set(**kwargs)

    def _feature_values(self, dataset: DataFrame) -> Column:
        # From the columns behind the vector, which takes a third of the time.
        return F.array(*[F.col(name).cast("double") for name in (*self.getOrDefault(self.inputCols), UTILITY, CARRIER_INDEX)])

    def fit_with_history(self, dataset: DataFrame) -> tuple[PipelineModel, list[float]]:
        weights = fit_choice_weights(dataset, list(WEIGHED))
        terms = " + ".join(f"coalesce({name}, {WEIGHED[name]}D) * {weight!r}D" for name, weight in weights.items())
        carriers = encode.top_categories(encode.value_counts(dataset, CARRIER), CARRIERS)
        labels = [row["airport"] for row in carriers.collect()] or [P.TEXT_MISSING]
        indexer = StringIndexerModel.from_labels(labels, inputCol=CARRIER, outputCol=CARRIER_INDEX, handleInvalid="keep")
        stages = [
            SQLTransformer(statement=f"SELECT *, {terms} AS {UTILITY} FROM __THIS__"),
            indexer,
            VectorAssembler(inputCols=[*self.getOrDefault(self.inputCols), UTILITY, CARRIER_INDEX], outputCol="features"),
        ]
        table = PipelineModel(stages).transform(dataset).withColumn(VALIDATION, F.pmod(F.xxhash64(P.GROUP), F.lit(8)) == 0)
        trees, history = super().fit_with_history(table)
        total = SQLTransformer(statement=f"SELECT *, {UTILITY} + {CORRECTION} AS score FROM __THIS__")
        return PipelineModel([*stages, trees, total]), history


def feature_gains(model: PipelineModel) -> dict[str, float]:
    """Total loss reduction of all splits on each feature."""
    assembler, trees, _ = model.stages[-3:]
    return dict(zip(assembler.getInputCols(), split_gains(trees)))
