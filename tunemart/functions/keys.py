"""Hash keys derived from row content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, md5

from tunemart.functions.numbers import ColumnOrName, as_column
from tunemart.schemas import BIGINT, columns

FINGERPRINT_COLUMNS = columns(fingerprint_high=BIGINT, fingerprint_low=BIGINT)
FINGERPRINT = tuple(FINGERPRINT_COLUMNS.names)


def play_id(session_id: ColumnOrName, start_time: ColumnOrName) -> Column:
    """Return the fact table's hash key: the MD5 of the session id concatenated with the whole-second start time.

    The key is null if either input is null. Plays in the same session and second share a key.
    """
    return md5(
        concat(
            as_column(session_id).cast("string"), as_column(start_time).cast("string")
        )
    )


def fingerprint(fields: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the fields as two bigint columns.

    This allows shuffling 16 bytes instead of a wide record. The probability of any collision among
    a trillion distinct records is about 1e-15. Spark's hash skips nulls, so a null indicator for
    each field is hashed too.
    """
    hash_args = ", ".join(
        [*(f"`{name}`" for name in fields), *(f"isnull(`{name}`)" for name in fields)]
    )
    return [
        expr(f"xxhash64('{col_name}', {hash_args})").alias(col_name)
        for col_name in FINGERPRINT
    ]
