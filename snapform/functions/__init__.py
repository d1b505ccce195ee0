"""Column expressions: numeric rules and football scalar functions."""

from snapform.functions.football import (
    ICON_EMOJI,
    RESULT_ICON_CODES,
    TEAM_CODE_RECODES,
    entity_label,
    expand_icon_codes,
    form_icon_codes,
    match_points,
    match_result,
    recode_team_code,
    strip_apostrophes,
)
from snapform.functions.numeric import (
    div,
    load_number,
    load_order,
    round_half_even_int,
    strict_float,
)

__all__ = [
    "ICON_EMOJI",
    "RESULT_ICON_CODES",
    "TEAM_CODE_RECODES",
    "div",
    "entity_label",
    "expand_icon_codes",
    "form_icon_codes",
    "load_number",
    "load_order",
    "match_points",
    "match_result",
    "recode_team_code",
    "round_half_even_int",
    "strict_float",
    "strip_apostrophes",
]
