"""Lease-based locking that prevents concurrent runs on a lake.

A run holds a short lease, stored as a folder named after its expiry time, and renews it periodically. If the
run crashes, the lease expires. Losing a lease is also safe: when two commits are based on the same version,
only one succeeds. The lock only avoids duplicate work.
"""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from annalake.errors import ConcurrentRunError
from annalake.storage.paths import ManagedFolder, SharedPath

LEASE_SECONDS = 30.0


@contextmanager
def exclusively(locks: SharedPath) -> Iterator[None]:
    """Hold the lock during the block. Wait for a stale lease to expire, but raise if an active run keeps the lock."""
    lease = _acquire(locks)
    stop_event = Event()

    def renew_lease() -> None:
        nonlocal lease
        while not stop_event.wait(LEASE_SECONDS / 3):
            previous_lease, lease = lease, _create_lease(locks)
            previous_lease.remove()

    renewal_thread = Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        lease.remove()


def _acquire(locks: SharedPath) -> ManagedFolder:
    deadline = time.time() + LEASE_SECONDS
    while True:
        lease, now = _create_lease(locks), time.time()
        conflicts = [
            name
            for name in locks.glob("until-*")
            if name != lease.name and float(name.split("-")[1]) > now
        ]
        if not conflicts:
            return lease
        lease.remove()
        if now > deadline:
            raise ConcurrentRunError(f"Another run holds {locks}/{conflicts[0]}.")
        # Retry with jitter so that two runs that start together do not repeatedly block each other.
        time.sleep(random.uniform(0, LEASE_SECONDS / 10))


def _create_lease(locks: SharedPath) -> ManagedFolder:
    lease = ManagedFolder(locks, f"until-{time.time() + LEASE_SECONDS:.3f}")
    lease.create()
    return lease
