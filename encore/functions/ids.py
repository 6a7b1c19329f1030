"""Formats of the identifiers in the listening data.

Ids are compared exactly as stored: no trimming and no case folding, so a padded
or upper-case user id is not valid.  Patterns end with \\z, since $ would also match before a
final line end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listener id: 40 lower-case hexadecimal characters.
USER_ID_PATTERN = r"^[0-9a-f]{40}\z"
# Song, track and artist ids: a two-letter prefix and 16 of A-Z and 0-9.
SONG_ID_PATTERN = r"^SO[A-Z0-9]{16}\z"
TRACK_ID_PATTERN = r"^TR[A-Z0-9]{16}\z"
ARTIST_ID_PATTERN = r"^AR[A-Z0-9]{16}\z"


def _matches(col: Column | str, pattern: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_user_id(col: Column | str) -> Column:
    return _matches(col, USER_ID_PATTERN)


def is_song_id(col: Column | str) -> Column:
    return _matches(col, SONG_ID_PATTERN)


def is_track_id(col: Column | str) -> Column:
    return _matches(col, TRACK_ID_PATTERN)


def is_artist_id(col: Column | str) -> Column:
    return _matches(col, ARTIST_ID_PATTERN)
