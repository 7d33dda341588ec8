"""Display labels used by the reports: route type names and path texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS route_type that the route dimension labels as a bus; every other value,
# null included, is labelled "Other".
BUS_ROUTE_TYPE = 3
BUS_LABEL = "Bus"
OTHER_LABEL = "Other"

# Separator of a full itinerary text, and of the short route text of the demo.
ITINERARY_SEPARATOR = " → "
SHORT_ROUTE_SEPARATOR = " -> "
SHORT_ROUTE_STOPS = 5
SHORT_ROUTE_ELLIPSIS = " ..."


def route_type_label(route_type: Column | str) -> Column:
    """``'Bus'`` for route type 3, ``'Other'`` for any other value or null."""
    t = F.col(route_type) if isinstance(route_type, str) else route_type
    return F.when(t == F.lit(BUS_ROUTE_TYPE), F.lit(BUS_LABEL)).otherwise(F.lit(OTHER_LABEL))


def stop_label(stop_id: Column | str, stop_name: Column | str) -> Column:
    """A stop's name, or its id in plain decimal when the name is unknown."""
    sid = F.col(stop_id) if isinstance(stop_id, str) else stop_id
    name = F.col(stop_name) if isinstance(stop_name, str) else stop_name
    return F.coalesce(name, sid.cast("string"))


def itinerary_text(labels: Column | str) -> Column:
    """All labels of a path joined by an arrow."""
    arr = F.col(labels) if isinstance(labels, str) else labels
    return F.array_join(arr, ITINERARY_SEPARATOR)


def short_route_text(labels: Column | str, stops: int = SHORT_ROUTE_STOPS) -> Column:
    """The first ``stops`` labels joined by ``' -> '``, then ``' ...'`` if the path is longer."""
    arr = F.col(labels) if isinstance(labels, str) else labels
    head = F.array_join(F.slice(arr, 1, stops), SHORT_ROUTE_SEPARATOR)
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(head, F.when(F.size(arr) > stops, F.lit(SHORT_ROUTE_ELLIPSIS)).otherwise(F.lit("")))
    )
