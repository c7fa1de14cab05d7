"""Exports for downstream tools: a directory of JSON Lines files containing the latest run's output."""

from pyspark.sql import DataFrame

from newsloom.sources.files import Folder, generate_unique_name

_PREFIX = "export-"


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the current export at ``path``, and read it back.

    Nothing is deleted. Previous exports are moved to ``_earlier``, which readers skip because of its underscore
    prefix. New files are fully staged before the swap, and the next run recovers from an interrupted swap.
    Raises ``FileExistsError`` if the directory contains visible entries that are not exports.
    """
    folder = Folder(df.sparkSession, path)
    run_id = generate_unique_name()
    existing_files = folder.glob("[!_.]*")
    if unexpected_files := [
        name for name in existing_files if not name.startswith(_PREFIX)
    ]:
        raise FileExistsError(
            f"{folder / unexpected_files[0]} is not an earlier export; choose another folder."
        )
    df.write.json(folder / f"_runs/{run_id}")
    for name in existing_files:
        folder.rename(name, f"_earlier/{name}")
    for name in folder.glob(f"_runs/{run_id}/part-*"):
        folder.rename(name, f"{_PREFIX}{run_id}-{name.rpartition('/')[2]}")
    return df.sparkSession.read.schema(df.schema).json(folder.path)
