"""Column helpers: liveness, blanks, breakout slices, message rendering."""

from .columns import (blank, breakout_child, diff_delta_text, diff_text, differs,
                      empty_or_null, is_grand_total, live, marker, node_breakout,
                      node_breakout_level1, node_breakout_level2, not_blank, num_text,
                      record_token, rtrim_id, sorted_join, trimmed)

__all__ = ["blank", "breakout_child", "diff_delta_text", "diff_text", "differs",
           "empty_or_null", "is_grand_total", "live", "marker", "node_breakout",
           "node_breakout_level1", "node_breakout_level2", "not_blank", "num_text",
           "record_token", "rtrim_id", "sorted_join", "trimmed"]
