"""Scalar functions of the football domain: results, form icons, labels, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The match provider codes some teams differently from the fantasy source.
# Provider code -> fantasy code.
TEAM_CODE_RECODES = {"NOT": "NFO"}

# Form letters and the shortcodes they are shown as: win, draw, loss.
RESULT_ICON_CODES = {"W": ":green_heart:", "D": ":yellow_heart:", "L": ":heart:"}

# Shortcodes and the emoji they expand to (green heart, yellow heart, red heart
# with the emoji presentation selector).
ICON_EMOJI = {
    ":green_heart:": "\U0001f49a",
    ":yellow_heart:": "\U0001f49b",
    ":heart:": "\u2764\ufe0f",
}


def match_result(scored: Column, conceded: Column) -> Column:
    """'W', 'D' or 'L' from one side's goals; NULL if either score is NULL."""
    return (
        F.when(scored > conceded, F.lit("W"))
        .when(scored < conceded, F.lit("L"))
        .when(scored == conceded, F.lit("D"))
    )


def match_points(scored: Column, conceded: Column) -> Column:
    """League points of one side: 3, 1 or 0; NULL if either score is NULL."""
    return (
        F.when(scored > conceded, F.lit(3))
        .when(scored < conceded, F.lit(0))
        .when(scored == conceded, F.lit(1))
    )


def form_icon_codes(form_results: Column) -> Column:
    """Replace each W, D, L of a form string by its shortcode."""
    out = form_results
    for letter, code in RESULT_ICON_CODES.items():
        out = F.replace(out, F.lit(letter), F.lit(code))
    return out


def expand_icon_codes(c: Column) -> Column:
    """Turn form shortcodes into emoji; NULL stays NULL."""
    out = c
    for code, emoji in ICON_EMOJI.items():
        out = F.replace(out, F.lit(code), F.lit(emoji))
    return out


def strip_apostrophes(name: Column) -> Column:
    """Remove every ASCII apostrophe from a name."""
    return F.replace(name, F.lit("'"), F.lit(""))


def entity_label(name: Column, group: Column) -> Column:
    """'Name [TEAM]'; NULL if either part is NULL."""
    return F.concat(name, F.lit(" ["), group, F.lit("]"))


def recode_team_code(code: Column) -> Column:
    """Map the match provider's team code to the fantasy source's code (exact match)."""
    out = code
    for provider, fantasy in TEAM_CODE_RECODES.items():
        out = F.when(out == F.lit(provider), F.lit(fantasy)).otherwise(out)
    return out
