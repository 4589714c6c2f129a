"""Query, audit and repair SCD Type 2 history. No operator assumes that the history is valid."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.functions.times import local_time, micros_between
from orderloom.operators.joins import lookup_join, with_keys_in
from orderloom.operators.mutations import ACTION, INSERT, ChangeSet, delete_where
from orderloom.operators.scd import (
    EFFECTIVE_TS,
    EXPIRY_TS,
    IS_CURRENT,
    PERIOD_COLUMNS,
    build_period_columns,
)
from orderloom.operators.timeline import Timeline, lead_value, max_before, sum_before
from orderloom.rules import OPEN_END
from orderloom.sources.workspace import materialize

# Keys with up to this many periods use a range join; longer histories use an interval tree.
MAX_JOINED_PERIODS = 64


def point_in_time_lookup(
    requests: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    request_id: str,
    time: str,
    values: Sequence[str],
) -> DataFrame:
    """Look up the state of each requested key as of the requested time.

    ``matches`` counts the periods that contain the time. If several match, the one with the latest
    start supplies ``effective_ts`` and the values, with ties broken by the greatest values. A null
    key or time never matches.
    """
    periods = (
        history.dropna(subset=list(keys))
        .where(F.col(EXPIRY_TS) > F.col(EFFECTIVE_TS))
        .select(
            *keys,
            EFFECTIVE_TS,
            EXPIRY_TS,
            F.struct(EFFECTIVE_TS, *values).alias("state"),
        )
    )
    requests = requests.select(request_id, *keys, time)
    skewed_keys = (
        periods.groupBy(*keys).count().where(F.col("count") > MAX_JOINED_PERIODS)
    )

    if skewed_keys.isEmpty():
        matches_df = _match_by_range_join(requests, periods, keys, time)
    else:
        skewed_keys = materialize(skewed_keys, "crowded-keys")
        regular_periods = lookup_join(periods, skewed_keys, keys, "left_anti")
        skewed_periods = lookup_join(periods, skewed_keys, keys, "left_semi")
        matches_df = _match_by_range_join(
            requests, regular_periods, keys, time
        ).unionByName(_match_by_interval_tree(requests, skewed_periods, keys, time))
    results_df = matches_df.groupBy(request_id).agg(
        F.sum("matches").alias("matches"), F.max("state").alias("state")
    )
    return results_df.select(request_id, "matches", "state.*")


def _match_by_range_join(
    requests: DataFrame, periods: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    in_period = (F.col(EFFECTIVE_TS) <= F.col(time)) & (F.col(time) < F.col(EXPIRY_TS))
    joined_df = lookup_join(requests, periods, keys, "left", in_period)
    return joined_df.select(*requests.columns, "state").withColumn(
        "matches", F.col("state").isNotNull().cast("long")
    )


def _match_by_interval_tree(
    requests: DataFrame, periods: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Match requests to any number of overlapping periods without a pairwise join.

    Uses a centred interval tree over the timestamp's bits. A period's level is the highest bit in
    which its first and last instants differ. At that level it spans the end of one cell and the
    start of the next. When a cell is swept from its outer edge towards that shared boundary, a
    period stays active once reached, so a running count and a running maximum resolve every request
    in the cell. Each request probes one cell per level used by its key.
    """
    origin = local_time("0001-01-01")
    first_micros = micros_between(origin, F.col(EFFECTIVE_TS))
    last_micros = micros_between(origin, F.col(EXPIRY_TS)) - 1
    periods = periods.withColumn(
        "level", F.length(F.bin(first_micros.bitwiseXOR(last_micros))) - 1
    )
    levels = periods.groupBy(*keys).agg(F.collect_set("level").alias("levels"))

    endpoints = periods.select(
        *keys,
        "level",
        "state",
        F.explode(F.array_distinct(F.array(first_micros, last_micros))).alias(
            "instant"
        ),
    )
    probes = lookup_join(requests.dropna(subset=[time]), levels, keys, "inner").select(
        *keys,
        time,
        F.explode("levels").alias("level"),
        micros_between(origin, F.col(time)).alias("instant"),
    )
    cell = F.call_function("shiftright", F.col("instant"), F.col("level"))
    events = endpoints.unionByName(probes, allowMissingColumns=True).withColumns(
        {
            "cell": cell,
            "walked": F.when(cell % 2 == 0, F.col("instant")).otherwise(
                -F.col("instant")
            ),
            "is_visit": F.col(time).isNotNull().cast("int"),
        }
    )
    cell_keys = [*keys, "level", "cell"]
    sort_columns = ["walked", "is_visit"]
    events = materialize(
        events.groupBy(*cell_keys, *sort_columns, time).agg(
            F.count("state").alias("entered"), F.max("state").alias("best")
        ),
        "period-marks",
    )
    results_df = (
        Timeline.of(events, cell_keys, sort_columns)
        .scan(matches=sum_before(F.col("entered")), state=max_before(F.col("best")))
        .rows()
        .where(F.col("is_visit") == 1)
        .groupBy(*keys, time)
        .agg(F.sum("matches").alias("matches"), F.max("state").alias("state"))
    )
    return lookup_join(requests, results_df, [*keys, time], "inner")


def audit_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with invalid history and a count of each type of violation.

    A valid history has exactly one current row, no empty periods, no gaps or overlaps, and the
    current flag set if and only if a row is open-ended.
    """
    is_current = F.col(IS_CURRENT) == 1
    row_count = F.col("n_rows")
    is_nonempty = F.col(EXPIRY_TS) > F.col(EFFECTIVE_TS)
    periods = Timeline.of(history, keys, [EFFECTIVE_TS, EXPIRY_TS]).collapse(
        F.count("*").alias("n_rows"),
        F.count_if(is_current).alias("n_current"),
        F.count_if(is_current != (F.col(EXPIRY_TS) == local_time(OPEN_END))).alias(
            "n_bad_flags"
        ),
    )
    # Each duplicate of a period counts as an overlap with its first occurrence.
    overlap_count = F.when(
        F.col(EFFECTIVE_TS) < F.col("covered_to"), row_count
    ).otherwise(row_count - 1)
    counts_df = periods.scan(
        covered_to=max_before(F.when(is_nonempty, F.col(EXPIRY_TS)))
    ).per_key(
        F.sum(row_count).alias("n_rows"),
        F.sum("n_current").alias("n_current"),
        sum_or_zero(F.when(~is_nonempty, row_count)).alias("n_empty"),
        F.sum("n_bad_flags").alias("n_bad_flags"),
        F.count_if(is_nonempty & (F.col(EFFECTIVE_TS) > F.col("covered_to"))).alias(
            "n_gaps"
        ),
        sum_or_zero(F.when(is_nonempty, overlap_count)).alias("n_overlaps"),
    )
    max_violations = F.greatest("n_empty", "n_bad_flags", "n_gaps", "n_overlaps")
    return counts_df.where((F.col("n_current") != 1) | (max_violations > 0))


def repair_history(
    history: DataFrame, keys: Sequence[str], faults: DataFrame | None = None
) -> ChangeSet:
    """Rebuild the history of keys that fail ``audit_periods`` from their periods' start times.

    Empty periods are dropped, but a key with only empty periods keeps its latest, so no key is
    lost. Among periods with the same start the longest is kept, with ties broken by the greatest
    values. Each period then expires when the next starts, and a key's last period is current.

    If precomputed ``faults`` for the whole history are given, the change set's ``reach`` is limited
    to the invalid keys.
    """
    row_filter = (
        None if faults is None else partial(with_keys_in, other=faults, keys=keys)
    )
    if faults is None:
        faults = materialize(audit_periods(history, keys), "faulty-keys")
    all_empty = (F.col("n_rows") == F.col("n_empty")).alias("_all_empty")
    flagged_df = lookup_join(history, faults.select(*keys, all_empty), keys)
    is_invalid = F.col("_all_empty").isNotNull()
    is_nonempty = F.col(EXPIRY_TS) > F.col(EFFECTIVE_TS)

    data_columns = [
        column for column in history.columns if column not in PERIOD_COLUMNS
    ]
    repairable_df = flagged_df.where(is_invalid & (is_nonempty | F.col("_all_empty")))
    timeline = (
        Timeline.of(repairable_df, keys, [EFFECTIVE_TS], sample_from=history)
        .break_ties(EXPIRY_TS, *data_columns)
        .scan(_end=lead_value(F.col(EFFECTIVE_TS)))
        .where(is_nonempty | F.col("_end").isNull())
    )
    repaired_df = timeline.rows().select(
        F.lit(INSERT).alias(ACTION),
        *data_columns,
        *build_period_columns(F.col(EFFECTIVE_TS), F.col("_end")),
    )
    existing_df = delete_where(flagged_df, is_invalid).rows.drop("_all_empty")
    return ChangeSet("REPAIR", existing_df.unionByName(repaired_df), row_filter)


def compute_daily_balance(
    history: DataFrame, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    """Compute ``n_rows`` and the ``total`` amount of rows valid at 00:00, per ``day`` and group.

    Output ends on the date of the latest ``effective_ts``. To avoid exploding periods into days,
    each emits a positive delta on its first day and a negative delta after its last. Balances are
    then a running sum over at most one row per day and group.
    """
    last_day = history.agg(F.max(EFFECTIVE_TS).cast("date")).scalar()
    deltas = F.array(
        F.struct(
            _ceil_to_day(F.col(EFFECTIVE_TS)).alias("day"), F.lit(1).alias("sign")
        ),
        F.struct(_ceil_to_day(F.col(EXPIRY_TS)).alias("day"), F.lit(-1).alias("sign")),
    )
    daily_deltas = (
        history.where(F.col(EXPIRY_TS) > F.col(EFFECTIVE_TS))
        .select(*group_columns, amount_column, F.inline(deltas))
        .groupBy(*group_columns, "day")
        .agg(
            F.sum("sign").alias("rows"),
            sum_or_zero(F.col("sign") * F.col(amount_column)).alias("sum"),
        )
    )
    window = Window.partitionBy(*group_columns).orderBy("day")
    balances = daily_deltas.select(
        *group_columns,
        "day",
        F.sum("rows").over(window).alias("n_rows"),
        F.sum("sum").over(window).alias("total"),
        F.date_sub(F.lead("day").over(window), 1).alias("until"),
    ).withColumn("until", F.least("until", last_day))
    return balances.where(
        (F.col("n_rows") > 0) & (F.col("day") <= F.col("until"))
    ).select(
        F.explode(F.sequence("day", "until")).alias("day"),
        *group_columns,
        "n_rows",
        "total",
    )


def _ceil_to_day(time: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly 00:00 keeps its own date."""
    day = time.cast("date")
    return F.date_add(day, (time > day.cast("timestamp_ntz")).cast("int"))
