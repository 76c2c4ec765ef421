"""Row frames for ordered windows."""

from pyspark.sql import Window, WindowSpec


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to span from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to span the entire partition, preserving the window's ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
