"""Housing segments by bedroom count."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

# Labels in display order; a segment's number is its index in this tuple.
SEGMENTS = ("Studio", "1-Bed", "2-Bed", "3-Bed", "4-Bed", "5+ Bed", "Unknown")
LARGEST_SEGMENT = SEGMENTS.index("5+ Bed")
UNKNOWN_SEGMENT = SEGMENTS.index("Unknown")


def segment_number(bedrooms: Column) -> Column:
    """Map a bedroom count to its segment. Out-of-range counts, including negatives, map to the largest segment."""
    exact_segment = when(bedrooms.between(0, LARGEST_SEGMENT), bedrooms)
    # Spark infers this expression is non-nullable, so a join on it adds no null filter that would re-parse `bedrooms`.
    return coalesce(
        exact_segment.when(bedrooms.isNotNull(), LARGEST_SEGMENT), lit(UNKNOWN_SEGMENT)
    )


def segment_label(segment_no: Column) -> Column:
    """Return the label for a `segment_number`."""
    return get(lit(list(SEGMENTS)), segment_no)
