"""Route typed click events into activity records, the input of session building.

Each known event type becomes one to three rows; unknown types give none.
Routing is a single generator over an array of structs built by a ``when``
chain, so it stays a narrow, codegen-friendly projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAYBACK_TYPES = ["Play", "Pause", "Position", "Stop", "Advance", "Resume"]

# The event types the routing knows, matched case-sensitively.
ROUTED_TYPES = [
    "Account", "AddToQueue", "Home", "Hover", "ItemPage", "Login", "Logout",
    "Play", "Pause", "Position", "Stop", "Advance", "Resume", "Queue", "Rate",
    "Recommendations", "Search", "VerifyPassword", "WriteReview",
]

# Action names written to a session's trail for the plain action events.
ACTION_NAMES = {
    "Login": "login",
    "Logout": "logout",
    "Queue": "reviewedQueue",
    "VerifyPassword": "verifiedPassword",
}

ACTIVITY_COLUMNS = [
    "user", "session", "ts", "received_at", "log_file", "line_no", "sub", "kind",
    "item", "items", "value", "length", "kid_signal",
]

# Canonical order of a user's activity rows.
ORDER_COLUMNS = ["ts", "session", "received_at", "log_file", "line_no", "sub"]


def _record(sub: int, kind: str, item: Column | None = None, items: Column | None = None,
            value: Column | None = None, length: Column | None = None,
            kid_signal: Column | None = None) -> Column:
    def or_null(c: Column | None, type_name: str) -> Column:
        return F.lit(None).cast(type_name) if c is None else c

    item = or_null(item, "string")
    items = F.array().cast("array<string>") if items is None else items
    value = or_null(value, "string")
    length = or_null(length, "string")
    kid_signal = or_null(kid_signal, "boolean")
    return F.struct(
        F.lit(sub).alias("sub"),
        F.lit(kind).alias("kind"),
        item.alias("item"), items.alias("items"), value.alias("value"),
        length.alias("length"), kid_signal.alias("kid_signal"),
    )


def activity_records(events: DataFrame) -> Column:
    """The array of activity structs one event routes to."""
    t = F.col("type")
    item = F.col("item")
    new_value = F.col("new_value")
    action_name = F.coalesce(*[F.when(t == k, F.lit(v)) for k, v in ACTION_NAMES.items()])
    return (
        F.when((t == "Account") & (F.col("sub_action") == "parentalControls"), F.array(
            _record(0, "close", value=new_value, kid_signal=new_value != "kid"),
            _record(1, "open", value=new_value, kid_signal=new_value == "kid"),
        ))
        .when(t == "Account", F.array(
            _record(0, "action", value=F.col("sub_action"), kid_signal=F.lit(False))))
        .when(t.isin(*ACTION_NAMES), F.array(
            _record(0, "action", value=action_name,
                    kid_signal=F.when(t == "VerifyPassword", F.lit(False)))))
        .when(t == "AddToQueue", F.array(_record(0, "queued", item=item)))
        .when(t == "Hover", F.array(_record(0, "hover", item=item)))
        .when(t == "ItemPage", F.array(_record(0, "browsed", item=item)))
        .when(t == "Home", F.array(
            _record(0, "popular", items=F.col("popular")),
            _record(1, "recommended", items=F.col("recommended")),
            _record(2, "recent", items=F.col("recent")),
        ))
        .when(t == "Recommendations", F.array(
            _record(0, "recommendations", items=F.col("recs"))))
        .when(t == "Search", F.array(_record(0, "searched", items=F.col("results"))))
        .when(t.isin(*PLAYBACK_TYPES) & ~F.col("payload_empty"), F.array(
            _record(0, "played", item=item, value=F.col("marker"))))
        .when(t == "Rate", F.array(_record(0, "rated", item=item, value=F.col("rating"))))
        .when(t == "WriteReview", F.array(
            _record(0, "reviewed", item=item, value=F.col("rating"), length=F.col("length"))))
    )


def clean_click_events(events: DataFrame) -> DataFrame:
    """Activity rows of typed click events (the columns of ``ACTIVITY_COLUMNS``)."""
    routed = events.select(
        "user", "session", "ts", "received_at", "log_file", "line_no",
        F.inline(activity_records(events)),
    )
    return routed.select(*ACTIVITY_COLUMNS)


def playback_events(events: DataFrame) -> DataFrame:
    """Playback events that carry a position, the six playback types merged."""
    return events.filter(F.col("type").isin(*PLAYBACK_TYPES) & ~F.col("payload_empty")).select(
        "log_file", "line_no", "user", "session", "ts", "type", "item", "marker")
