"""Feed configuration and merge rules."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from entiloom.feeds.mapping import RowMapping
from entiloom.sources.base import Source

# The feed name is also used as its staging folder name, so it must be a plain identifier.
_FEED_NAME = re.compile(r"[a-z][a-z0-9_]{0,62}")


@dataclass(frozen=True)
class MergeRules:
    """Change detection and validation options for incremental merges.

    By default, a row updates its entity whenever the two documents differ, even if the row only
    omits keys. With ``effective_only``, it counts as an update only if the merge changes the entity,
    which suits feeds of partial documents. If ``context_fields`` is set, rows that violate that
    schema are rejected. ``keep_versions`` stores the post-merge entity document with each row.
    """

    effective_only: bool = False
    context_fields: DataFrame | None = None
    keep_versions: bool = False


@dataclass(frozen=True)
class Feed:
    """A source and its mapping, which is all that is needed to define a new feed.

    ``position`` names an integer source column that orders rows with the same entity key: a
    backfill keeps the lowest, and a sync merges them in ascending order. A backfill that stages
    fewer than ``min_rows`` rows fails before modifying the store. With ``closed_window``, a run
    reads only up to its captured watermark, so consecutive runs do not overlap.
    """

    name: str
    source: Source
    mapping: RowMapping
    position: str | None = None
    rules: MergeRules = MergeRules()
    min_rows: int = 0
    closed_window: bool = False
    retention_days: int = 7

    def __post_init__(self) -> None:
        if not _FEED_NAME.fullmatch(self.name):
            raise ValueError(
                f"a feed's name must match {_FEED_NAME.pattern}, unlike {self.name!r}"
            )
        if not isinstance(self.source, Source):
            raise TypeError(
                f"feed {self.name} needs a Source, not {type(self.source).__name__}"
            )
        if not callable(self.mapping):
            raise TypeError(f"the mapping of feed {self.name} must be a function")
        if self.min_rows < 0:
            raise ValueError(f"min_rows of feed {self.name} must not be negative")
