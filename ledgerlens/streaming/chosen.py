"""Which capture of an article counts, as keyed streaming state.

The class travels with the tasks, so executors need not have this package installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _order(capture: Row) -> tuple:
    return capture.at, capture.capture_id


class ChosenCaptures(StatefulProcessor):
    """Emits a URL's chosen capture whenever another one is chosen.

    Captures that are read together are judged file by file, in the order in which the files
    arrived; ``step`` numbers the changes of choice.

    The newest primary counts, or the newest fallback if the primary's error matches
    ``refused``. Only a fallback's page is kept: it may be needed long after it came, a
    primary's never is.
    """

    def __init__(self, refused: str) -> None:
        self.refused = refused

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.primary = handle.getValueState("primary", "at string, id bigint, error string")
        self.fallback = handle.getValueState(
            "fallback", "at string, id bigint, error string, html string")
        self.chosen = handle.getValueState("chosen", "id bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrivals: dict[str, dict[str, Row]] = {}  # the newest capture of each tier in each file
        for row in rows:
            newest = arrivals.setdefault(row.arrival, {})
            if row.tier not in newest or _order(row) > _order(newest[row.tier]):
                newest[row.tier] = row
        step, sent = 0, set()
        for arrival in sorted(arrivals):
            row = self._choose(arrivals[arrival])
            if row is not None:
                step += 1
                capture_id, error, html = row
                # A capture that is chosen again brings its page only once.
                yield Row(url=key[0], capture_id=capture_id, error=error,
                          html=None if capture_id in sent else html, step=step)
                sent.add(capture_id)

    def _choose(self, newest: dict[str, Row]) -> tuple | None:
        """(id, error, html) of the capture that counts from now on; None if it did before."""
        primary, fallback = self.primary.get(), self.fallback.get()
        page = None  # of the newest primary, if it came now
        row = newest.get("primary")
        if row is not None and (primary is None or _order(row) > tuple(primary[:2])):
            primary, page = (*_order(row), row.error), row.html
            self.primary.update(primary)
        row = newest.get("fallback")
        if row is not None and (fallback is None or _order(row) > tuple(fallback[:2])):
            fallback = (*_order(row), row.error, row.html)
            self.fallback.update(fallback)
        if primary is None:
            return None
        replaced = fallback is not None and re.search(self.refused, primary[2] or "")
        _, *choice = fallback if replaced else (*primary, page)
        if self.chosen.exists() and self.chosen.get()[0] == choice[0]:
            return None
        self.chosen.update((choice[0],))
        return tuple(choice)

    def close(self) -> None:
        pass
