"""Arguments and validation rules for the load and count jobs.

Arguments are strings from the command line or a run history table. All are required and must be
non-empty, and ``incremental_run`` must be exactly '0' (full) or '1' (incremental).
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

FULL, INCREMENTAL = "0", "1"

_MISSING = "missing arguments: "
_WRONG_MODE = f"incremental_run must be {FULL} or {INCREMENTAL}"


@dataclass(frozen=True, kw_only=True)
class JobArgs:
    """Arguments shared by both jobs: the store's namespace and table, and the run mode."""

    store_space: str
    store_table: str
    incremental_run: str

    def __post_init__(self) -> None:
        missing_args = [
            name for name in self.argument_names() if not getattr(self, name)
        ]
        if missing_args:
            raise ValueError(_MISSING + ", ".join(missing_args))
        if self.incremental_run not in (FULL, INCREMENTAL):
            raise ValueError(_WRONG_MODE)

    @classmethod
    def argument_names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def refusal(cls) -> Column:
        """Return the validation error for each row of a run history table, or null if valid.

        Applies the same rules as ``__post_init__``.
        """
        missing_args = concat_ws(
            ", ",
            *(
                when(coalesce(name, lit("")) == "", name)
                for name in cls.argument_names()
            ),
        )
        return when(missing_args != "", concat(lit(_MISSING), missing_args)).when(
            ~col("incremental_run").isin(FULL, INCREMENTAL), _WRONG_MODE
        )

    @property
    def incremental(self) -> bool:
        return self.incremental_run == INCREMENTAL


@dataclass(frozen=True, kw_only=True)
class LoadJobArgs(JobArgs):
    """Arguments for the load job. ``csv_file`` is a file, directory or glob pattern."""

    csv_file: str


@dataclass(frozen=True, kw_only=True)
class CountJobArgs(JobArgs):
    """Arguments for the count job. Both collections are stored in ``result_db``."""

    result_db: str
    hourly_collection: str
    daily_collection: str
