"""Keys and hashes that identify papers, domains and content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION_SUFFIX = r"v([0-9]+)\z"


def paper_key(entry_id: Column | str) -> Column:
    """Strip the version suffix from an id to get the key shared by all versions of a paper."""
    base_id = F.regexp_replace(entry_id, _VERSION_SUFFIX, "")
    return F.nvl2(_parse_version_suffix(entry_id), base_id, entry_id)


def paper_version(entry_id: Column | str) -> Column:
    """Return the version number from the id's ``v<N>`` suffix, or 0 if there is none."""
    return F.coalesce(_parse_version_suffix(entry_id), F.lit(0))


def _parse_version_suffix(entry_id: Column | str) -> Column:
    """Parse the version suffix as an int, returning null if it is missing or overflows.

    An overflowing suffix stays part of the key, so such ids remain distinct.
    """
    return F.regexp_extract(entry_id, _VERSION_SUFFIX, 1).try_cast("int")


def domain_key(name: Column | str) -> Column:
    """Normalise a domain or family name by replacing ``-`` and ``.`` with ``_``."""
    return F.translate(name, "-.", "__")


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle instead of the text. Null and empty text hash differently."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def nested_digest(value: Column | str) -> Column:
    """Return a 128-bit hash of an array or struct.

    Spark's hash functions skip nulls, so the value is converted to JSON to preserve null positions.
    """
    return text_digest(F.to_json(value))
