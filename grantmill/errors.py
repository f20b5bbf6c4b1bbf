"""Exception types that callers may want to handle separately."""


class MissingInputError(FileNotFoundError):
    """A required file or table is missing or was only partially written."""


class MissingColumnError(ValueError):
    """An input file's header is missing a required column."""


class MalformedFileError(ValueError):
    """An input file has no valid header or contains a record with malformed quoting."""


class StageError(RuntimeError):
    """A refresh stage failed; the original exception is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
