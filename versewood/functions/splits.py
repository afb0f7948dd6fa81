"""Deterministic splits based on a key hash, reproducible across clusters and file layouts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

from versewood.functions.text import null_to_empty
from versewood.settings import SEED, TRAIN_PERCENT

TRAIN = "train"
TEST = "test"


def hash_bucket(key_col: str, num_buckets: int = 100, seed: int = SEED) -> Column:
    """Return a bucket in ``[0, num_buckets)`` from the first 32 MD5 bits of ``<seed>:<key>``.

    MD5 is used so that other systems can compute the same bucket. A null key is treated as empty.
    """
    digest = md5(concat(lit(f"{seed}:"), null_to_empty(key_col)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )


def assign_split(
    key_col: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test'. Equal keys get the same split, regardless of the other rows."""
    return when(hash_bucket(key_col, 100, seed) < train_percent, TRAIN).otherwise(TEST)
