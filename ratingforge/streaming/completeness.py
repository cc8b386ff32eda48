"""How complete each boardgame's comments are, kept up to date while responses arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratingforge.operators.crawl_log import page_elements

RESULT = "item_id long, total_items int, pages_seen int, comments_seen long, pages_expected int"
# Of each page the newest response and its number of comments, and the largest total claimed so far.
STATE = "pages array<string>, raw_ids array<long>, comments array<long>, total int"


def _add_responses(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pages, raw_ids, comments, total = state.get if state.exists else ([], [], [], None)
    held = {page: (raw_id, n) for page, raw_id, n in zip(pages, raw_ids, comments)}
    arrived: dict[tuple, int] = {}
    for frame in frames:
        for page, raw_id, n, claimed in zip(frame["page"], frame["raw_id"], frame["comments"], frame["total"]):
            place = (None if pd.isna(page) else page, int(raw_id))
            arrived[place] = arrived.get(place, 0) + int(n)  # a response may list a game twice
            if not pd.isna(claimed):
                total = int(claimed) if total is None else max(total, int(claimed))
    for (page, raw_id), n in arrived.items():
        if page not in held or raw_id > held[page][0]:
            held[page] = raw_id, n
    state.update((list(held), [r for r, _ in held.values()], [n for _, n in held.values()], total))
    yield pd.DataFrame({"item_id": [key[0]], "total_items": [total or 0], "pages_seen": [sum(p is not None for p in held)],
                        "comments_seen": [sum(n for _, n in held.values())], "pages_expected": [(total or 0) // 100 + 1]})


def live_completeness(log: DataFrame) -> DataFrame:
    """The updated row of each boardgame that the newest responses of a streamed ``log`` hold.

    For each page the response with the largest raw_id counts, whenever it arrives.  The state of a game has
    one entry for each of its pages, and a response brings one row for each game it holds, not for each comment.
    """
    return page_elements(log).groupBy("item_id").applyInPandasWithState(
        _add_responses, RESULT, STATE, "update", GroupStateTimeout.NoTimeout)
