"""The four popularity-by-success quadrants and their chart styling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName, as_column

# The quadrant labels and their chart colours, in series order.
COLORS = {
    "TOPPERS": "rgb(255, 0, 0)",
    "HIDDEN GEMS": "rgb(0, 255, 0)",
    "QUERIDINHOS DOS FÃS": "rgb(0, 0, 255)",
    "CRINGES": "rgb(128, 128, 128)",
}
CATEGORIES = list(COLORS)
TOPPERS, HIDDEN_GEMS, FAN_FAVOURITES, CRINGES = CATEGORIES

# Tooltip template for a point: name, appearances, conversion rate and top-4 finishes.
TOOLTIP = "<b>%s</b><br>Total de Aparições: %d<br>Taxa de Top 4: %.2f%%<br>Quantidade de Top 4: %d<br>"

MARKER_SCALE = 3


def classify_quadrant(is_strong: Column, is_popular: Column) -> Column:
    """Return an entrant's quadrant label from its strength and popularity flags."""
    strong_label = F.when(is_popular, TOPPERS).otherwise(HIDDEN_GEMS)
    weak_label = F.when(is_popular, FAN_FAVOURITES).otherwise(CRINGES)
    return F.when(is_strong, strong_label).otherwise(weak_label)


def series_order(category: ColumnOrName = "category") -> Column:
    """Return a category's 1-based position in the legend, or null for an unknown label."""
    return F.nullifzero(F.array_position(F.lit(CATEGORIES), as_column(category)))


def series_color(category: ColumnOrName = "category") -> Column:
    """Return a category's series colour, or null for an unknown label."""
    colors = F.map_from_arrays(F.lit(CATEGORIES), F.lit(list(COLORS.values())))
    return F.try_element_at(colors, as_column(category))


def bubble_size(
    scale: int = MARKER_SCALE, appearances: ColumnOrName = "appearances"
) -> Column:
    """Return a deck's bubble size, proportional to its appearances."""
    return as_column(appearances) * scale


def format_tooltip(
    deck: ColumnOrName = "deck",
    appearances: ColumnOrName = "appearances",
    top_rate: ColumnOrName = "top_rate",
    top_count: ColumnOrName = "top_count",
) -> Column:
    """Format a point's tooltip. The name is not escaped, and a null name renders as empty."""
    rate = as_column(top_rate).cast("double")
    text = F.format_string(
        TOOLTIP, F.coalesce(deck, F.lit("")), appearances, rate, top_count
    )
    return F.when(
        F.isnotnull(appearances) & F.isnotnull(rate) & F.isnotnull(top_count), text
    )
