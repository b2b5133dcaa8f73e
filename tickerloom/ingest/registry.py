"""Registry for looking up ingestion sources by name."""

from __future__ import annotations

from tickerloom.ingest.builtin import filings_source, news_source, stock_source
from tickerloom.ingest.source import Source


class Registry:
    """The sources available for ingestion. Stock, RSS and SEC are registered by default."""

    def __init__(self) -> None:
        self._sources: dict[str, Source] = {}
        self.register(stock_source(), news_source(), filings_source())

    def register(self, *sources: Source) -> Registry:
        """Register sources, replacing any existing source with the same name."""
        self._sources.update((source.name, source) for source in sources)
        return self

    def get(self, name: str) -> Source:
        if name not in self._sources:
            raise ValueError(
                f"Unknown source {name!r}; choose from {', '.join(self._sources)}"
            )
        return self._sources[name]
