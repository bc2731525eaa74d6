"""Names for working columns beside a caller's own."""

from pyspark.sql import DataFrame


def unused(frame: DataFrame, *names: str) -> list[str]:
    """The names with as many leading underscores as it takes that frame has none of them, in whatever case."""
    taken, lead = {c.lower() for c in frame.columns}, "_"
    while any((lead + n).lower() in taken for n in names):
        lead += "_"
    return [lead + n for n in names]
