"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from postloom.sources.tables import PartitionedTable


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def fail_on_nth_call(
    target_class: type, method_name: str, call_number: int = 1
) -> AbstractContextManager:
    """Patch a method so that its nth call (1-based) fails before the method runs."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InjectedFailure
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, wrapper)


def fail_during_partition_overwrite(day: str) -> AbstractContextManager:
    """Fail a partition overwrite after deleting the old rows but before writing the new ones."""
    original = PartitionedTable.replace

    def truncate_and_fail(table, df, *args, **kwargs):
        original(table, df.limit(0), [day])
        raise InjectedFailure

    return mock.patch.object(PartitionedTable, "replace", truncate_and_fail)
