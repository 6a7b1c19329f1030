"""Repeatable per-row random numbers.

Spark's ``rand`` and samplers depend on partitioning and task order, so a rerun
after a repartition or an executor loss can draw different rows.  Instead every
sampling step hashes the row's natural key: u is the first eight hex digits of
the MD5 of ``'<seed>|<salt>|<key1>|<key2>...'``, read as an unsigned 32-bit
integer and divided by 2**32.  Each step uses its own salt so that, for example,
a split and a later sample are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_32 = float(2 ** 32)


def uniform(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) that depends only on the seed, the salt and the keys."""
    parts = [F.lit(str(seed)), F.lit(salt)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)
