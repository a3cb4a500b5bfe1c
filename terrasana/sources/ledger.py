"""A ledger of requests to remote services: what was asked, how often, and what came back.

Every attempt is appended to the ledger with its raw answer, failed ones too. What is left to ask follows from the
ledger alone, so a run that was stopped goes on where it was: it asks again neither what was answered nor what has
used up its attempts.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana.functions import is_json

ATTEMPT = T.StructType([
    T.StructField("attempt", T.IntegerType()),
    T.StructField("answered", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


class RequestLedger:
    """Attempts at requests, in the folder ``path``; each request is named by its ``keys`` and tried ``attempts`` times at most.

    One run at a time may use a ledger. ``at_once`` requests are asked before their attempts are logged, so a stopped
    run loses the answers to as many at most.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], attempts: int = 3, at_once: int = 50_000):
        self.spark, self.path, self.keys, self.attempts, self.at_once = spark, path, list(keys), attempts, at_once

    def log(self) -> DataFrame:
        """Every attempt made so far, with the raw answer."""
        schema = T.StructType([*[T.StructField(k, T.StringType()) for k in self.keys], *ATTEMPT.fields])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # nothing was asked yet
                raise
            return self.spark.createDataFrame([], schema)

    def standing(self, requests: DataFrame) -> DataFrame:
        """``requests`` with the number of ``attempts``, whether one was ``answered``, and the last one's status and response_id."""
        made = self.log().groupBy(*self.keys).agg(
            F.max("attempt").alias("attempts"), F.bool_or("answered").alias("answered"),
            F.max_by(F.struct("http_status", "response_id"), "attempt").alias("last"))
        return requests.join(made, self.keys, "left").select(
            *requests.columns, F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.coalesce("answered", F.lit(False)).alias("answered"),
            F.col("last.http_status").alias("last_status"), F.col("last.response_id").alias("response_id"))

    def run(self, requests: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Ask until every request is answered or out of attempts, and return how each of them stands.

        ``requests`` has one row per key. ``ask`` takes requests with the number of the coming ``attempt`` and returns
        them with http_status, fetched_at, body and error, and with response_id if answers have one. An attempt
        succeeds if its status is 200 and its body is one complete JSON value.
        """
        while True:
            due = self.standing(requests).where((F.col("attempts") < self.attempts) & ~F.col("answered"))
            waiting = due.count()
            if not waiting:
                return self.standing(requests)
            portions = -(-waiting // self.at_once)
            portion = F.pmod(F.xxhash64(*self.keys), F.lit(portions))
            # Attempts logged meanwhile don't change which requests are in this round.
            due = due.select(*requests.columns, (F.col("attempts") + 1).alias("attempt"), portion.alias("_portion")).checkpoint()
            for number in range(portions):
                answers = ask(due.where(F.col("_portion") == number).drop("_portion"))
                if "response_id" not in answers.columns:
                    answers = answers.withColumn("response_id", F.lit(None).cast("long"))
                success = F.coalesce((F.col("http_status") == 200) & is_json("body"), F.lit(False))
                (answers.withColumn("answered", success).select(*self.keys, *ATTEMPT.names)
                 .write.mode("append").parquet(self.path))
