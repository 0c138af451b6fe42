"""Reading the input tables and writing report tables."""

from hhreach.sources.tables import INPUT_TABLES, Inputs, read_table
from hhreach.sources.sinks import checkpoint_root, output_root, replace_table

__all__ = ["INPUT_TABLES", "Inputs", "read_table", "checkpoint_root", "output_root", "replace_table"]
