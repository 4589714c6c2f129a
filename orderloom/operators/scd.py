"""Slowly changing dimensions of types 1, 2 and 3 (Kimball and Ross, The Data Warehouse Toolkit).

A change holds a key's state after it. ``order_by`` names the change time and then the columns that
decide between changes at one instant, of which only the last counts. Changes without a key or a
time are ignored. Tracked values are compared exactly, and null equals only null.

A type 2 row is valid from ``effective_ts``, included, to ``expiry_ts``, excluded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import all_of
from orderloom.functions.times import local_time, format_time
from orderloom.operators.cleaning import add_placeholder_columns
from orderloom.operators.joins import lookup_join
from orderloom.operators.mutations import (
    ACTION,
    INSERT,
    KEEP,
    UPDATE,
    ChangeSet,
    assign_from_source,
    merge,
    deduplicate_by_key,
    update_where,
)
from orderloom.operators.ranking import get_latest_per_key
from orderloom.operators.timeline import (
    Timeline,
    lead_value,
    max_before,
    lag_value,
    sum_after,
)
from orderloom.rules import OPEN_END
from orderloom.sources.workspace import materialize

IS_CURRENT = "is_current"
EFFECTIVE_TS = "effective_ts"
EXPIRY_TS = "expiry_ts"
PERIOD_COLUMNS = (IS_CURRENT, EFFECTIVE_TS, EXPIRY_TS)

_STORED = "_stored"


def filter_valid_changes(
    changes: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """The changes that say whose they are and when they happened."""
    return changes.where(all_of(F.col(column).isNotNull() for column in [*keys, time]))


def scd1_apply(
    dimension: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    mostly_matched: bool = False,
) -> ChangeSet:
    """Overwrite each key with its latest change, insert new keys and keep the others.

    A change sets the columns that both tables have. If the dimension stores the ``order_by``
    columns, a change must also be later than the stored row, so late and repeated changes never
    undo newer ones. ``mostly_matched`` is as in ``merge``.
    """
    latest = get_latest_per_key(
        filter_valid_changes(changes, keys, order_by[0]), keys, order_by
    )
    values = assign_from_source(
        [column for column in dimension.columns if column in changes.columns]
    )
    stored_order = [column for column in order_by if column in dimension.columns]
    condition = source_is_newer(stored_order) if order_by[0] in stored_order else None
    return merge(
        dimension,
        latest,
        keys,
        on_match=values,
        on_insert=values,
        condition=condition,
        source_is_keyed=True,
        mostly_matched=mostly_matched,
    )


def source_is_newer(order_by: Sequence[str]) -> Column:
    """A merge condition: the source has a time, and the target has none or an earlier one.

    Further columns decide between equal times; where they are null the target stays.
    """
    later = F.lit(False)
    for column in reversed(order_by):
        new = F.col(f"source.{column}")
        old = F.col(f"target.{column}")
        later = (new > old) | ((new == old) & later)
    time = order_by[0]
    return later | (
        F.col(f"target.{time}").isNull() & F.col(f"source.{time}").isNotNull()
    )


def scd2_init(
    rows: DataFrame, effective_ts: datetime | str, high_ts: datetime | str = OPEN_END
) -> DataFrame:
    """The initial load: every row is current from ``effective_ts`` on."""
    return rows.withColumns(
        {
            IS_CURRENT: F.lit(1),
            EFFECTIVE_TS: local_time(effective_ts),
            EXPIRY_TS: local_time(high_ts),
        }
    )


def scd2_split(dimension: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current table, and the history table, which holds the current rows as well."""
    return dimension.where(F.col(IS_CURRENT) == 1), dimension


def scd2_build(
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Type 2 history from changes alone: one row per unbroken run of equal tracked values.

    ``n_changes`` counts the changes in the run, one per instant, and ``next_x`` is the value that a
    tracked column ``x`` has in the run after it.
    """
    time, *ties = order_by
    changes = filter_valid_changes(changes, keys, time).select(
        *keys, *tracked, *order_by
    )
    state = F.struct(*tracked)
    runs = (
        Timeline.of(changes, keys, [time])
        .break_ties(*ties, state)
        .scan(_before=lag_value(state), _to_come=sum_after(F.lit(1)))
        .where(~state.eqNullSafe(F.col("_before")))
        .scan(_next=lead_value(F.struct(time, "_to_come", *tracked)))
        .rows()
    )
    return runs.select(
        *keys,
        *tracked,
        (F.col("_to_come") - F.coalesce("_next._to_come", F.lit(-1))).alias(
            "n_changes"
        ),
        *[F.col("_next")[column].alias(f"next_{column}") for column in tracked],
        *build_period_columns(F.col(time), F.col("_next")[time]),
    )


def scd2_apply(
    dimension: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_by: Sequence[str],
) -> ChangeSet:
    """Extend a type 2 dimension that has at most one current row per key.

    A change whose tracked values differ from the current row's closes that row and opens a new one.
    The new row inherits the columns that changes lack. Changes at or before the start of the stored
    current row are skipped (see ``scd2_late_changes``), so applying a batch twice is harmless.
    Closed rows pass through without a shuffle.
    """
    time, *ties = order_by
    attributes = [c for c in dimension.columns if c not in (*keys, *PERIOD_COLUMNS)]
    fed = [column for column in attributes if column in changes.columns]
    inherited = [column for column in attributes if column not in fed]
    is_current = F.col(IS_CURRENT) == 1

    feed = filter_valid_changes(changes, keys, time).select(
        *keys, *fed, F.col(time).alias(EFFECTIVE_TS), F.struct(*ties).alias("_ties")
    )
    current = dimension.where(is_current).select(*keys, *attributes, EFFECTIVE_TS)
    state, stored = F.struct(*tracked), F.col(_STORED)
    runs = (
        Timeline.of(
            _union_stored_and_changes(current, feed),
            keys,
            [EFFECTIVE_TS],
            sample_from=feed,
        )
        .break_ties(stored, "_ties", state)
        .scan(_before=lag_value(state))
        .where(stored | ~state.eqNullSafe(F.col("_before")))
        .scan(
            _end=lead_value(F.col(EFFECTIVE_TS)),
            _stored_later=sum_after(stored.cast("int")),
            _heritage=max_before(F.when(stored, F.struct(*inherited))),
        )
        .rows()
    )
    action = (
        F.when(~stored, INSERT).when(F.col("_end").isNotNull(), UPDATE).otherwise(KEEP)
    )
    periods = runs.where(F.col("_stored_later") == 0).select(
        action.alias(ACTION),
        *keys,
        *fed,
        *[
            F.coalesce(column, F.col("_heritage")[column]).alias(column)
            for column in inherited
        ],
        *build_period_columns(F.col(EFFECTIVE_TS), F.col("_end")),
    )
    return ChangeSet("MERGE", _get_expired_rows(dimension).unionByName(periods))


def scd2_late_changes(
    dimension: DataFrame, changes: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """The changes that ``scd2_apply`` skips because the current row starts at or after them."""
    current, _ = scd2_split(dimension)
    starts = current.select(*keys, F.col(EFFECTIVE_TS).alias("_start"))
    late = F.col(time) <= F.col("_start")
    return lookup_join(
        filter_valid_changes(changes, keys, time), starts, keys, "left_semi", late
    )


def scd2_apply_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    at: datetime | str,
) -> ChangeSet:
    """Extend a type 2 dimension from a full extract taken at one time.

    Current rows that began earlier and differ from the extract are closed. Every key of the extract
    that is then left without a current row gets one. Keys that the extract lacks stay as they are.
    A stored dimension that is partitioned by ``is_current`` keeps the files of its closed rows.
    """
    snapshot = snapshot.dropna(subset=list(keys))
    state = F.struct(*tracked)
    is_current = F.col(IS_CURRENT) == 1
    outdated = (
        is_current & (F.col(EFFECTIVE_TS) < local_time(at)) & (state != F.col("_now"))
    )

    # The tracked columns alone say which keys change. Written out, that list has a known size, and
    # neither table's whole rows need a shuffle when it is short.
    extracted = deduplicate_by_key(snapshot.select(*keys, *tracked), keys)
    extracted = extracted.select(*keys, state.alias("_now"))
    current = dimension.where(is_current).groupBy(*keys, *tracked, IS_CURRENT)
    current = current.agg(
        F.min(EFFECTIVE_TS).alias(EFFECTIVE_TS), F.max(EFFECTIVE_TS).alias("_latest")
    )
    stays = (F.col("_latest") >= local_time(at)) | (
        is_current & (state == F.col("_now"))
    )
    verdicts = lookup_join(extracted, current, keys).groupBy(*keys, "_now")
    verdicts = verdicts.agg(
        F.count_if(outdated).alias("_closed"), F.count_if(stays).alias("_left")
    )
    opens = F.col("_left") == 0
    changing = materialize(
        verdicts.where(opens | (F.col("_closed") > 0)), "changing-keys"
    )

    closing = {IS_CURRENT: F.lit(0), EXPIRY_TS: local_time(at)}
    compared = lookup_join(dimension, changing.select(*keys, "_now"), keys)
    stored = update_where(compared, outdated, closing).rows.drop("_now")
    opened = deduplicate_by_key(
        lookup_join(snapshot, changing.where(opens), keys, "left_semi"), keys
    )
    opened = add_placeholder_columns(scd2_init(opened, at), dimension.schema)
    inserted = opened.select(F.lit(INSERT).alias(ACTION), *dimension.columns)
    return ChangeSet(
        "MERGE", stored.unionByName(inserted), lambda rows: rows.where(is_current)
    )


def scd3_apply(
    dimension: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep one row per key with each tracked value, the one before it and when it switched.

    A tracked column ``x`` gets ``previous_x`` and ``x_changed_ts``, null until its first switch; a
    new key's first change is no switch. The dimension's column named like the change time says how
    recent the row is. Changes that are not later are skipped, and the column moves on with the
    others, so the result can take the next batch. Other columns stay as stored.
    """
    time, *ties = order_by
    feed = filter_valid_changes(changes, keys, time).select(
        *keys, *tracked, time, F.struct(*ties).alias("_ties")
    )
    memory = {
        column: (f"previous_{column}", f"{column}_changed_ts") for column in tracked
    }
    for column, (old_value, switch_time) in memory.items():
        types = feed.select(
            F.col(column).alias(old_value), F.col(time).alias(switch_time), time
        )
        dimension = add_placeholder_columns(dimension, types.schema)

    state = F.struct(*tracked)
    stored = F.col(_STORED)
    position = F.struct(time)
    steps = (
        Timeline.of(
            _union_stored_and_changes(dimension, feed), keys, [time], sample_from=feed
        )
        .break_ties(stored, "_ties", state)
        .scan(_before=lag_value(state))
    )

    before = F.col("_before")
    values = {c: F.max_by(c, stored) for c in dimension.columns if c not in keys}
    values[time] = F.max(time)
    for column, (old_value, switch_time) in memory.items():
        switches = (
            ~stored & before.isNotNull() & ~F.col(column).eqNullSafe(before[column])
        )
        # The stored row outranks switches among the skipped changes before it.
        rank = F.when(stored | switches, position)
        values[column] = F.max_by(column, position)
        for name, at_switch in (
            (old_value, before[column]),
            (switch_time, F.col(time)),
        ):
            values[name] = F.max_by(
                F.when(switches, at_switch).otherwise(F.col(name)), rank
            )
    result = steps.per_key(*[value.alias(name) for name, value in values.items()])
    return result.select(*dimension.columns)


def build_period_columns(start: Column, end: Column) -> list[Column]:
    """The three type 2 columns of a period. One without an end is current."""
    return [
        end.isNull().cast("int").alias(IS_CURRENT),
        start.alias(EFFECTIVE_TS),
        F.coalesce(end, local_time(OPEN_END)).alias(EXPIRY_TS),
    ]


def format_period_bounds(dimension: DataFrame) -> DataFrame:
    """Show both ends of each period as text, since year 9999 is beyond what pandas can hold."""
    return dimension.withColumns(
        {c: format_time(F.col(c)) for c in (EFFECTIVE_TS, EXPIRY_TS)}
    )


def _get_expired_rows(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col(IS_CURRENT) != 1).select(
        F.lit(KEEP).alias(ACTION), "*"
    )


def _union_stored_and_changes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored rows and changes as one table, so that a single pass in time order replaces a join."""
    return stored.withColumn(_STORED, F.lit(True)).unionByName(
        feed.withColumn(_STORED, F.lit(False)), allowMissingColumns=True
    )
