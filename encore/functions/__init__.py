"""Column expressions shared by the operators (all JVM-side built-ins)."""

from encore.functions.ids import (
    ARTIST_ID_PATTERN,
    SONG_ID_PATTERN,
    TRACK_ID_PATTERN,
    USER_ID_PATTERN,
    is_artist_id,
    is_song_id,
    is_track_id,
    is_user_id,
)
from encore.functions.hashing import uniform
from encore.functions.text import clip_text, strip_quotes, utc_day

__all__ = [
    "ARTIST_ID_PATTERN", "SONG_ID_PATTERN", "TRACK_ID_PATTERN", "USER_ID_PATTERN",
    "is_artist_id", "is_song_id", "is_track_id", "is_user_id",
    "uniform", "clip_text", "strip_quotes", "utc_day",
]
