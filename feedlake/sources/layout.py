"""Record layout configuration for syncing a feed."""

from dataclasses import dataclass

from feedlake.recall import CURSOR_FIELD, KEY, TEXT_COLUMNS


@dataclass(frozen=True)
class FeedLayout:
    """A feed's record key and YYYYMMDD cursor field, both top-level string fields.

    `documented` lists flattened fields that start as string columns, in this order, regardless of the initial data.
    """

    key: str
    cursor_field: str
    documented: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key.lower() == self.cursor_field.lower() or {
            self.key[:1],
            self.cursor_field[:1],
        } & {"", "_"}:
            raise ValueError(
                "The key and the cursor field need different names that start with no underscore"
            )

    @property
    def text_columns(self) -> tuple[str, ...]:
        """The string columns present in every table of this feed."""
        return tuple(dict.fromkeys([self.key, *self.documented, self.cursor_field]))


RECALL_FEED = FeedLayout(KEY, CURSOR_FIELD, TEXT_COLUMNS)
