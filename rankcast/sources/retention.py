"""Find warehouse directories that are no longer referenced and can be deleted."""

from collections.abc import Iterator

from rankcast.sources.filesystem import Location
from rankcast.sources.warehouse import Warehouse


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the table directories that were replaced or never committed, down to partition level.

    They are safe to delete when no job is writing and all readers of older versions have finished.
    """

    def find_unreferenced(
        folder: str, referenced_paths: list[list[str]]
    ) -> Iterator[str]:
        for name in Location(warehouse.spark, folder).child_names():
            subpaths = [rest for first, *rest in referenced_paths if first == name]
            if "=" in name and not subpaths:
                yield f"{folder}/{name}"
            elif subpaths and all(subpaths):
                yield from find_unreferenced(f"{folder}/{name}", subpaths)

    return [
        unreferenced
        for table, folders in warehouse.begin().folders_in_use().items()
        for unreferenced in find_unreferenced(
            f"{warehouse.location}/{table}", [path.split("/") for path in folders]
        )
    ]
