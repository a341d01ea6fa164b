"""Tuning settings read from the Spark configuration. None of them affects job results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables above this size use a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = Setting("spark.fleetlens.broadcastBytes", 64 * 1024 * 1024)

# Maximum size of the key filter broadcast in place of an oversized lookup table. 0 disables it.
KEY_FILTER_BYTES = Setting("spark.fleetlens.keyFilterBytes", 64 * 1024 * 1024)

# A CSV upload or map file stored in a table is parsed by multiple tasks if it exceeds this size.
LARGE_UPLOAD_BYTES = Setting("spark.fleetlens.largeUploadBytes", 4 * 1024 * 1024)

# Keys with fewer rows than this are never split across tasks.
MIN_SLICE_ROWS = Setting("spark.fleetlens.minSliceRows", 25_000)

# Number of sub-bins per histogram bin in each pass of an exact quantile search.
SUB_BINS_PER_BIN = Setting("spark.fleetlens.binParts", 16_384)

# A linear model's normal equations are collected up to this size. Larger ones stay distributed.
PAIR_SUM_BYTES = Setting("spark.fleetlens.pairSumBytes", 256 * 1024 * 1024)

# Limits on a linear model's weights and solver iterations. Exceeding either raises an error.
MAX_WEIGHTS = Setting("spark.fleetlens.maxWeights", 1_000_000)
MAX_SOLVER_STEPS = Setting("spark.fleetlens.maxSolverSteps", 100_000)

# Partition count for a new table that is upserted by key. A batch rewrites the affected partitions.
TABLE_BUCKETS = Setting("spark.fleetlens.tableBuckets", 16)

# Target size of each key bucket in a history table. The bucket count grows with the table.
BUCKET_BYTES = Setting("spark.fleetlens.bucketBytes", 1024 * 1024 * 1024)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.fleetlens.stream.filesPerBatch", 10_000)

# Streaming trigger interval in seconds. At 0, the job processes all available input and stops.
STREAM_INTERVAL = Setting("spark.fleetlens.stream.intervalSeconds", 0)
