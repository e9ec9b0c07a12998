"""Aggregate runs of consecutive rows with the same state (gaps and islands)."""

from pyspark.sql import DataFrame

from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate


def aggregate_runs(
    groups: OrderedGroups, state_col: str, time_col: str, **aggregates: str
) -> DataFrame:
    """Return one row per maximal run of a group's consecutive rows with the same non-null state.

    A null state ends the current run without starting a new one. The result has the group keys,
    a 1-based ``run_no``, ``started_at``, ``ended_at`` (``time_col`` of the row after the run, if
    any), and the SQL ``aggregates`` over the run. No group or run needs to fit in a single task.
    """
    lagged = groups.running(
        last_before={"_previous": f"named_struct('state', {state_col})"}
    )
    flagged = lagged.selectExpr("*", f"NOT {state_col} <=> _previous.state AS _changed")
    run_start_flag = f"int(_changed AND {state_col} IS NOT NULL)"
    numbered = groups.then(flagged).running(
        sum_before={"_earlier_runs": run_start_flag}
    )

    # Emit each row up to twice: as a member of its own run and as the previous run's end marker.
    current_run_no = (
        f"IF({state_col} IS NOT NULL, _earlier_runs + {run_start_flag}, NULL)"
    )
    ended_run_no = "IF(_changed AND _previous.state IS NOT NULL, _earlier_runs, NULL)"
    run_rows = numbered.selectExpr(
        "*", f"posexplode(array({current_run_no}, {ended_run_no})) AS (_ends, run_no)"
    ).filter("run_no IS NOT NULL")
    return aggregate(
        run_rows,
        [*groups.keys, "run_no"],
        f"min({time_col}) FILTER (WHERE _ends = 0) AS started_at",
        f"min({time_col}) FILTER (WHERE _ends = 1) AS ended_at",
        *(
            f"{expr} FILTER (WHERE _ends = 0) AS {name}"
            for name, expr in aggregates.items()
        ),
    )
