"""Derived fields computed from other fields in the same row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks the start of the measurements in a catalogue size note.
MEASUREMENTS_MARKER = "Medidas"

# Matches a full video URL or short link; the capture group is the 11-character video ID.
VIDEO_LINK_PATTERN = (
    r"\Ahttps?://(?:[0-9a-zA-Z-]+\.)?"
    r"(?:(?:youtu\.be|clip\.example)/|(?:youtube\.com|video\.example)\S*[^\w\-\s])"
    r"([\w \-]{11})(?:[?=&+%./][?=&+%\w\-./]*)?\z"
)


def unchanged(value: Column) -> Column:
    """Return the value unchanged, for fields copied from another field."""
    return value


def composite_id(group: Column, code: Column, name: Column) -> Column:
    """Build the label ``<group> - <code> - <name>``, keeping separators for empty parts."""
    return F.concat_ws(" - ", group, code, name)


def size_suffix(note: Column) -> Column:
    """Strip any text before the first measurements marker (case-sensitive), if it is present."""
    return F.substr(note, F.greatest(F.instr(note, MEASUREMENTS_MARKER), F.lit(1)))


def extract_video_id(link: Column) -> Column:
    """Extract the video ID if the entire string is a video URL; otherwise return null."""
    return F.get(F.regexp_extract_all(link, F.lit(VIDEO_LINK_PATTERN), 1), 0)


def video_id(link: Column) -> Column:
    """Extract the ID from a video URL, returning any other input unchanged."""
    return F.regexp_replace(link, VIDEO_LINK_PATTERN, "$1")
