"""Column expressions shared by every operator (all JVM-side built-ins)."""

from brokerstat.functions.paths import (drop_node, glob_literal_prefix, glob_literal_suffix,
                                        glob_node_count, glob_to_regex, node, node_count,
                                        path_matches_glob)
from brokerstat.functions.patterns import starts_with_regex
from brokerstat.functions.timefmt import (epoch_seconds_rounded, epoch_string, parse_lookback,
                                          slot_of, slot_range_filter, utc_day, utc_hour)

__all__ = [
    "drop_node", "glob_literal_prefix", "glob_literal_suffix", "glob_node_count", "glob_to_regex",
    "node", "node_count", "path_matches_glob", "starts_with_regex", "epoch_seconds_rounded", "epoch_string",
    "parse_lookback", "slot_of", "slot_range_filter", "utc_day", "utc_hour",
]
