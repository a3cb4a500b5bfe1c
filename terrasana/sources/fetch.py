"""Remote lookups as a distributed step: one request row in, one response row out.

The request table is spread over ``partitions`` tasks and each task calls the
caller's ``fetch`` function for its rows inside ``mapInPandas``, so the calls
run in parallel on the executors and nothing passes through the driver. A
failed call gives a row with its status and error text instead of failing the
job; the raw responses are meant to be written as a snapshot straight away, so
later runs replay them without calling the service again.
"""

import datetime as dt
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# What ``fetch(service, params)`` returns: (http_status, body text, error text); the status is None without an answer.
FetchResult = tuple[int | None, str | None, str | None]

RESPONSE_FIELDS = [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def fetch_responses(requests: DataFrame, fetch: Callable[..., FetchResult], partitions: int,
                    also: Sequence[str] = ()) -> DataFrame:
    """``requests`` (with ``service`` and ``params``) plus the raw response of each row.

    ``partitions`` bounds how many calls run at once across the cluster. ``fetch`` gets the row's values of the
    columns in ``also`` as further arguments.
    """
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)

    def call_all(batches):
        for pdf in batches:
            out = []
            for service, params, *more in zip(pdf["service"], pdf["params"], *[pdf[c] for c in also]):
                try:
                    status, body, error = fetch(service, dict(params or {}), *more)
                except Exception as e:  # a failed call is data, not a job failure
                    status, body, error = 599, None, f"{type(e).__name__}: {e}"
                out.append((dt.datetime.now(dt.UTC).replace(tzinfo=None), status, body, error))
            cols = pd.DataFrame(out, columns=["fetched_at", "http_status", "body", "error"],
                                index=pdf.index).astype({"http_status": "Int32"})
            yield pd.concat([pdf, cols], axis=1)

    return requests.repartition(partitions).mapInPandas(call_all, schema)
