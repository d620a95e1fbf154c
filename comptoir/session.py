"""Session helpers: sensible defaults and a shared scratch folder.

Jobs that must write intermediate or output files (copies, reports, stream
checkpoints) place them under the session's checkpoint folder, which a
cluster names in ``spark.checkpoint.dir`` and every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here relies on: adaptive execution re-plans joins and
#: shuffle sizes from runtime statistics and splits skewed join partitions; a
#: fixed UTC zone keeps date <-> timestamp conversions stable; streaming state
#: (running totals per key) lives in RocksDB on local disk instead of the
#: executor heap, with its changes checkpointed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_conf(input_bytes: int, partition_bytes: int = 256 << 20,
                 broadcast_bytes: int = 64 << 20, shuffled_share: float = 0.1) -> dict[str, str]:
    """Settings sized for a batch job reading ``input_bytes`` on a cluster.

    Scan splits are ``partition_bytes``, larger once the input would need more
    than 50,000 of them.  Shuffles get one partition per ``partition_bytes`` of
    the share of the input that is shuffled, 200 to 10,000 of them: each map
    task writes a block for each, and at 100 TB that makes half a billion.
    Joins broadcast a side only when its measured size is under
    ``broadcast_bytes``.  For streams see ``streaming_conf``.
    """
    split_bytes = max(partition_bytes, input_bytes // 50_000)
    shuffle_partitions = min(10_000, max(200, int(input_bytes * shuffled_share) // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def streaming_conf(partitions: int = 200) -> dict[str, str]:
    """Settings for a streaming job.

    Every shuffle partition keeps its own state store for the life of the
    stream, whatever a batch holds, so there are few of them.
    """
    return {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(partitions)}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("comptoir")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared place for job files.

    Uses the folder the session already has (``spark.checkpoint.dir`` or an
    earlier ``setCheckpointDir``).  Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since
    a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="comptoir-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
