"""A provider that answers from recorded responses, for tests of fetching."""

import pandas as pd

from tidemark.functions.shipping import ship_with_tasks


class ReplayTransport:
    """A transport answering from recorded responses carried on each work
    row (``recorded_status``, ``recorded_attempts``, ``recorded_body``): it
    answers 429 for the recorded retries and then the recorded outcome, and
    fails like a broken connection where nothing was recorded."""

    def __init__(self):
        self.calls: dict = {}

    def __call__(self, req: dict) -> tuple[int | None, str | None]:
        key = (req["requested_id"], str(req["date"]))
        n = self.calls.get(key, 0) + 1
        self.calls[key] = n
        status = req.get("recorded_status")
        if status is None or pd.isna(status):
            raise ConnectionError("no response recorded")
        tries = int(req.get("recorded_attempts") or 1)
        if n < tries:
            return 429, None
        return int(status), req.get("recorded_body")


ship_with_tasks(__name__)
