"""Connection options loaded from a file, to keep passwords off the command line."""

from pathlib import Path


def read_options(path: str | None) -> dict[str, str]:
    """Parse ``name=value`` lines, skipping blanks and ``#`` comments. Return ``{}`` if no path."""
    lines = map(str.strip, Path(path).read_text().splitlines()) if path else []
    pairs = (line.split("=", 1) for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, value in pairs}
