"""Composite feature jobs: raw offers to model-ready train and test matrices.

``offer_features`` and ``trip_features`` add per-offer and within-session
features in one projection each; all session windows share one exchange on
``ranker_id``. ``OfferPreprocessor`` learns every data-dependent choice
(binary columns, flag columns, narrowed types) on the train table with one
aggregate per step and applies it to train and test alike, so both tables
get the same columns. ``MatrixBuilder`` adds the departure-airport encodings,
the taxes check, the drop lists and aligns test to train.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprank import presets as P
from grouprank.functions import duration_minutes, nan_to_null
from grouprank.operators import encode, impute, schema, selection, temporal, windows
from grouprank.operators import features as FT
from grouprank.plans import common
from grouprank.session import cut_lineage
from grouprank.sources import holiday_dates, offers_by_session


def parse_leg_times(df: DataFrame) -> DataFrame:
    """Leg time texts to local timestamps plus ``{name}_offset_min``."""
    return temporal.parse_timestamps(df, P.RAW_TIMES)


def parse_durations(df: DataFrame) -> DataFrame:
    """Duration texts to minutes (double), in place."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: duration_minutes(F.col(c)) for c in P.DURATION_COLUMNS if c in types and types[c] == "string"}
    )


def session_window_features(types: dict[str, str]) -> dict[str, Column]:
    """Price and duration ranks and gaps within the session, and the session size."""
    price = "totalPrice"
    out = {
        "price_rank": windows.ordinal_rank_expr(price).cast("double"),
        "totalPrice_rank_in_group": windows.relative_rank_expr(price),
        "price_pct_rank": windows.pct_rank_expr(price),
        "duration_rank": windows.average_rank_expr("total_duration"),
        "duration_pct_rank": windows.pct_rank_expr("total_duration"),
        "price_from_median": windows.diff_from_median_expr(price),
        "duration_diff_from_min": windows.diff_from_min_expr("total_duration"),
        "is_cheapest": windows.is_min_expr(price),
        "is_most_expensive": windows.is_max_expr(price),
        "group_size": windows.group_size_expr(),
    }
    return out


def offer_features(df: DataFrame | SparkSession, data_dir: str | None = None) -> DataFrame:
    """Per-offer and within-session features (durations, prices, segments, loyalty, ranks).

    Called with ``(spark, data_dir)`` it builds the features of the train
    offers. Input columns keep precedence over new ones of the same name.
    """
    if isinstance(df, SparkSession):
        df = common.train_sessions(df, data_dir)
    df = parse_durations(df)
    df = df.withColumn("totalPrice", nan_to_null(F.col("totalPrice")))
    types = dict(df.dtypes)
    first = FT.merge(FT.duration_totals(types), FT.duration_ratio(types))
    base = df.withColumns({k: v for k, v in first.items() if k not in types or k in ("total_duration",)})
    types = dict(base.dtypes)
    block = FT.merge(
        FT.price_features(types),
        {"total_segments": FT.segment_counts(types)["total_segments"]},
        {k: v for k, v in FT.trip_shape(types).items() if k != "num_legs"},
        session_window_features(types),
        FT.token_count(types),
        FT.loyalty_match(types),
        FT.baggage_total(types),
        FT.fee_features(types),
        temporal.calendar_parts(types, P.LEG_TIMES, P.LEG_TIMES),
        temporal.business_time(types),
        FT.direct_flags(types),
        FT.vip_flag(types),
        FT.membership_flags(types),
        FT.row_mean(types),
    )
    calendar_keep = {f"{c}_hour" for c in P.LEG_TIMES} | {f"{c}_weekday" for c in P.LEG_TIMES}
    block = {
        k: v
        for k, v in block.items()
        if k not in types and (not k.startswith("legs") or k in calendar_keep or k.endswith("_business_time"))
    }
    return base.withColumns(block)


def trip_features(
    df: DataFrame | SparkSession, data_dir: str | None = None, holidays: list | None = None
) -> DataFrame:
    """Calendar parts, holiday flags, lead days, flight duration, price per minute, baggage and policy flags.

    Called with ``(spark, data_dir)`` it reads the train offers and the
    holiday calendar. New columns overwrite input columns of the same name.
    """
    if isinstance(df, SparkSession):
        spark = df
        holidays = temporal.holiday_date_set(holiday_dates(spark, data_dir))
        df = common.train(spark, data_dir)
    holidays = holidays or []
    types = dict(df.dtypes)
    block = FT.merge(
        temporal.calendar_parts(types, P.RAW_TIMES, []),
        temporal.holiday_flags(types, holidays, P.RAW_TIMES),
        temporal.lead_days(types),
        {"num_legs": FT.leg_count_expr(types)},
        FT.segment_counts(types),
        {"total_flight_duration": FT.duration_totals(types)["total_flight_duration"]},
        FT.price_per_duration(types),
        FT.policy_flag(types),
        FT.baggage_flags(types),
    )
    return df.withColumns(block)


@dataclass
class OfferPreprocessor:
    """Raw offers to the feature table, with choices learned on train.

    Steps: parse times, fill the loyalty list, zero-fill binary columns,
    offer and trip features, text categories to tokens, the null policy,
    drop the non-informative columns.
    """

    holidays: list = field(default_factory=list)
    binary: list[str] = field(default_factory=list)
    policy: impute.NullPolicy | None = None

    def _base(self, df: DataFrame) -> DataFrame:
        df = parse_leg_times(df)
        if P.LOYALTY_COLUMN in df.columns:
            df = df.withColumn(P.LOYALTY_COLUMN, F.coalesce(F.col(P.LOYALTY_COLUMN), F.lit("")))
        return df

    def _features(self, df: DataFrame) -> DataFrame:
        df = impute.fill_binary(df, [c for c in self.binary if c in df.columns])
        df = offer_features(df)
        df = trip_features(df, holidays=self.holidays)
        return impute.fill_categorical(df)

    def fit(self, train: DataFrame) -> "OfferPreprocessor":
        self.fit_transform(train)
        return self

    def fit_transform(self, train: DataFrame, materialise: bool = True, delivered: DataFrame | None = None) -> DataFrame:
        """Learn the choices on ``train`` and return its feature table.

        The wide feature table is materialised once (a reliable checkpoint),
        so the fitting aggregate and the final projection do not recompute it.
        ``delivered`` is ``train`` with its copies of offers: they do not change
        which columns are binary, and reading them needs no shuffle.
        """
        base = self._base(train)
        values = base if delivered is None else self._base(delivered)
        found = {r["column"] for r in impute.detect_binary_columns(values).where("is_binary").collect()}
        self.binary = [c for c in base.columns if c in found and c not in (P.ID,)]
        feats = self._features(base)
        if materialise:
            feats = cut_lineage(feats)
        self.policy = impute.NullPolicy.fit(feats)
        return self._finish(feats)

    def _finish(self, feats: DataFrame) -> DataFrame:
        if self.policy is not None:
            feats = self.policy.transform(feats)
        return schema.drop_listed_columns(feats, P.NON_INFORMATIVE_COLUMNS)

    def transform(self, df: DataFrame, materialise: bool = False) -> DataFrame:
        feats = self._features(self._base(df))
        if materialise:
            feats = cut_lineage(feats)
        return self._finish(feats)


def preprocess_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of train and test offers, told apart by ``side``.

    Fills and flags are learned on the train offers. Types are the narrowest
    that hold the values of both tables; test offers have a null label.
    """
    train = common.train_sessions(spark, data_dir)
    test = offers_by_session(common.test(spark, data_dir))
    for offers in (train, test):
        schema.validate_required(offers)
    prep = OfferPreprocessor(holidays=temporal.holiday_date_set(holiday_dates(spark, data_dir)))
    features = prep.fit_transform(train, delivered=common.train_raw(spark, data_dir)).withColumn("side", F.lit("train"))
    features = features.unionByName(prep.transform(test, materialise=True).withColumn("side", F.lit("test")), allowMissingColumns=True)
    return schema.narrow_types(features)


def impute_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null policy on the train feature table: infinities to NULL, fills and missing flags."""
    holidays = temporal.holiday_date_set(holiday_dates(spark, data_dir))
    feats = cut_lineage(trip_features(offer_features(common.train_sessions(spark, data_dir)), holidays=holidays))
    return impute.NullPolicy.fit(feats).transform(feats)


@dataclass
class MatrixBuilder:
    """Train and test feature tables to aligned matrices.

    Adds the departure-airport train count and hub flag, drops ``taxes`` when
    it nearly duplicates the price gap to the median, applies the drop list,
    keeps feature columns only and aligns test to the train columns.
    """

    corr_threshold: float = 0.95
    drop_columns: list[str] = field(default_factory=lambda: list(P.MATRIX_DROP_COLUMNS))
    feature_schema: list[tuple[str, str]] = field(default_factory=list)
    counts: DataFrame | None = None
    top: DataFrame | None = None
    drop_taxes: bool = False

    def fit(self, train: DataFrame) -> "MatrixBuilder":
        airport = P.DEPARTURE_AIRPORT
        known = train.where(F.col(airport) != P.TEXT_MISSING)  # the token of a missing airport is not an airport
        self.counts = encode.value_counts(known, airport).cache()
        self.top = encode.top_categories(self.counts, P.HUB_COUNT)
        if {"taxes", "price_from_median"}.issubset(train.columns):
            r = selection.signed_correlation(train, "taxes", "price_from_median")
            self.drop_taxes = r is not None and abs(r) > self.corr_threshold
        shaped = self._shape(train)
        self.feature_schema = [
            (f.name, f.dataType.simpleString()) for f in shaped.schema.fields if f.name not in P.NON_FEATURES
        ]
        return self

    def _shape(self, df: DataFrame) -> DataFrame:
        airport = P.DEPARTURE_AIRPORT
        if airport in df.columns:
            df = encode.category_count(df, self.counts, airport, "dep_freq")
            df = encode.top_category_flag(df, self.top, airport, "dep_is_hub")
        if self.drop_taxes:
            df = df.drop("taxes")
        return schema.drop_listed_columns(df, self.drop_columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Keys, label (when present) and the aligned feature columns."""
        shaped = self._shape(df)
        keys = [c for c in (P.ID, P.GROUP, P.LABEL) if c in shaped.columns]
        aligned = schema.align_schema(shaped, self.feature_schema, keys)
        aligned = schema.nonfinite_to_null(aligned)
        text = [n for n, t in self.feature_schema if t == "string"]
        return aligned.withColumns({c: F.coalesce(F.col(c), F.lit(P.TEXT_MISSING)) for c in text})


def prepare_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned train and test feature matrices, stacked with a ``side`` column."""
    holidays = temporal.holiday_date_set(holiday_dates(spark, data_dir))
    train = common.train_sessions(spark, data_dir)
    test = offers_by_session(common.test(spark, data_dir))
    for offers in (train, test):
        schema.validate_required(offers)
    prep = OfferPreprocessor(holidays=holidays)
    train_f = prep.fit_transform(train, delivered=common.train_raw(spark, data_dir))
    test_f = prep.transform(test, materialise=True)
    builder = MatrixBuilder().fit(train_f)
    x_train = builder.transform(train_f).withColumn("side", F.lit("train"))
    x_test = builder.transform(test_f).withColumn("side", F.lit("test"))
    return x_train.unionByName(x_test, allowMissingColumns=True)
