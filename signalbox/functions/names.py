"""Column expressions for deriving identifiers and normalizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_line_id(route_id: Column) -> Column:
    """Extract the line ID from ``<feed>-<line>-<source>-<variant>``: everything before the second hyphen, if any."""
    return F.substring_index(route_id, "-", 2)


def name_key(name: Column) -> Column:
    """Normalize a station name for matching across feeds: lowercase it, collapse spaces and trim."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def file_name(file_path: Column, source_dir: Column) -> Column:
    """Return the path relative to ``source_dir``, or null if it is outside that directory or equal to it."""
    is_under_source_dir = file_path.startswith(source_dir) & (file_path != source_dir)
    return F.when(is_under_source_dir, F.substr(file_path, F.length(source_dir) + 1))


def object_key(prefix: Column, name: Column) -> Column:
    """Join a prefix and a name into an object storage key, converting backslashes to forward slashes."""
    return F.translate(F.concat(prefix, F.lit("/"), name), "\\", "/")
