"""Joins on potentially skewed keys, such as a site that accounts for a third of all events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.operators.sequences import Sequences, latest
from siteloom.sources.scratch import materialize


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key in ``facts``.

    Spark broadcasts ``lookup`` if its measured size is small. Otherwise it shuffles both sides and splits skewed
    partitions, unless an adjacent aggregate or join shares the join's partitioning, as a ``groupBy`` on the same
    key does. Null-safe equality partitions on different expressions than the plain join keys, so the join gets
    its own shuffles. Null keys still never match.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def as_of_join(
    probes: DataFrame,
    probe_order: Sequence[str],
    states: DataFrame,
    state_order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add a ``state`` struct to each probe: its key's latest row in ``states`` at or before its time, or null.

    Each ordering is a time column and a numeric tiebreaker. Both sides are unioned and sorted into one sequence
    per key, which avoids pairing each probe with every state for its key.
    """
    order = ["_at", "_is_probe", "_tie"]

    def prepare_for_union(
        df: DataFrame, struct_name: str, time_col: str, tiebreak_col: str
    ) -> DataFrame:
        sort_cols = dict(
            zip(
                order,
                [F.col(time_col), F.lit(struct_name == "probe"), F.col(tiebreak_col)],
            )
        )
        return df.withColumns(sort_cols).select(
            *keys, *order, F.struct(*df.columns).alias(struct_name)
        )

    probe_rows = prepare_for_union(probes, "probe", *probe_order)
    state_rows = prepare_for_union(states, "new_state", *state_order)
    timeline = materialize(probe_rows.unionByName(state_rows, allowMissingColumns=True))
    forward_filled = Sequences.of(timeline, keys, order).running(
        state=latest(F.col("new_state"))
    )
    return forward_filled.rows.where("_is_probe").select("probe.*", "state")
