"""Baseflow separation using three passes of the Lyne and Hollick (1979) recursive filter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.operators.ordering import with_day_runs

RECESSION_CONSTANT = 0.925


def _filter_pass(flow: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Compute ``b[i] = min(x[i], a * b[i-1] + (1 - a) / 2 * (x[i] + x[i-1]))``, resetting at each run start.

    Each step has the form ``b -> min(cap, gain * b + inflow)``, which is closed under composition. The recurrence
    can therefore be evaluated as a prefix scan with a doubling stride, vectorized across all runs in a batch.
    """
    cap = flow.copy()
    gain = np.where(is_run_start, 0.0, RECESSION_CONSTANT)
    inflow = np.where(
        is_run_start, flow, (1 - RECESSION_CONSTANT) / 2 * (flow + np.roll(flow, 1))
    )
    stride = 1
    while stride < len(flow) and gain.any():
        cap[stride:] = np.minimum(
            cap[stride:], gain[stride:] * cap[:-stride] + inflow[stride:]
        )
        inflow[stride:] = gain[stride:] * inflow[:-stride] + inflow[stride:]
        gain[stride:] = gain[stride:] * gain[:-stride]
        stride *= 2
    return np.minimum(cap, inflow)


def _apply_three_pass_filter(runs: pa.Array) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(runs.value_lengths().to_numpy())))
    is_run_start = np.zeros(offsets[-1], dtype=bool)
    is_run_start[offsets[:-1]] = True
    forward = _filter_pass(runs.flatten().to_numpy(), is_run_start)
    backward = _filter_pass(forward[::-1], np.roll(is_run_start, -1)[::-1])[::-1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), _filter_pass(backward, is_run_start)
    )


def separate_baseflow(flows: DataFrame) -> DataFrame:
    """Add ``baseflow`` to non-negative daily flows, filtering each run of consecutive dates independently.

    Window functions cannot express this recurrence, so each run is passed to a UDF as an array of daily values.
    """
    flows_with_runs = with_day_runs(
        flows.filter(F.col("flow") >= 0), ["site_no"], "flow_date"
    )
    days = F.sort_array(F.collect_list(F.struct("flow_date", "flow"))).alias("days")
    runs = flows_with_runs.groupBy("site_no", "run_no").agg(
        F.min("flow_date").alias("run_start"), days
    )
    filtered = runs.withColumn(
        "baseflow",
        F.arrow_udf(_apply_three_pass_filter, "array<double>")(F.col("days.flow")),
    )
    exploded = filtered.select(
        "site_no", "run_start", F.inline(F.arrays_zip("days", "baseflow"))
    )
    return exploded.select(
        "site_no", "days.flow_date", "run_start", "days.flow", "baseflow"
    )
