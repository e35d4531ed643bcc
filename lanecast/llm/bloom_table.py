"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011) of 64-bit digests, many tables at a time.

A table has `PARTS` rows of `width` cells, and each digest goes into one cell of each row. A cell holds how many
digests it got, their sum and the sum of their checksums, all modulo 2^64. Subtracting two tables cancels what both
sets have, however large they are, and leaves a table of just their differences.
"""

import numpy as np

from lanecast.llm.hashing import GOLDEN_RATIO_64, mix64

PARTS, FIELDS = 3, 3
_COUNT, _DIGESTS, _CHECKSUMS = range(FIELDS)


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests ^ GOLDEN_RATIO_64)


def _update_cells(
    tables: np.ndarray, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    width = tables.shape[2]
    signs = signs.view(np.uint64)
    entries = np.column_stack([signs, signs * digests, signs * _checksums(digests)])
    # Each width has hashes of its own, so digests that were stuck together get a new chance in a larger table.
    for part, seed in enumerate(
        mix64(np.arange(PARTS * width, PARTS * (width + 1), dtype=np.uint64))
    ):
        np.add.at(
            tables[:, part],
            (owners, (mix64(digests + seed) % width).view(np.int64)),
            entries,
        )


def build_tables(
    owners: np.ndarray, digests: np.ndarray, count: int, width: int
) -> np.ndarray:
    """`count` tables, each holding the digests that it owns."""
    tables = np.zeros((count, PARTS, width, FIELDS), np.uint64)
    _update_cells(tables, owners, digests, np.ones(len(digests), np.int64))
    return tables


def sizes(tables: np.ndarray) -> np.ndarray:
    """How many digests each table holds."""
    return tables[:, 0, :, _COUNT].view(np.int64).sum(axis=1)


def peel(
    differences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Empty subtracted tables by taking out digests that are alone in a cell, which leaves others alone in theirs.

    Returns:
        Which tables came out empty, and for these the owner, value and sign (+1 or -1) of every digest.
    """
    tables = differences.copy()
    active = np.arange(len(differences))
    peeled = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    # A table cannot give more digests than it has cells. One that seems to is damaged, and would never stop.
    for _ in range(PARTS * tables.shape[2]):
        # A digest has one cell in each part, so within a part none is met twice.
        for part in range(PARTS):
            table, cell = np.nonzero(
                np.abs(tables[active, part, :, _COUNT].view(np.int64)) == 1
            )
            signs, digests, checksums = tables[active[table], part, cell].T
            alone = _checksums(signs * digests) == signs * checksums
            owners, digests, signs = (
                active[table[alone]],
                (signs * digests)[alone],
                signs[alone].view(np.int64),
            )
            _update_cells(tables, owners, digests, -signs)
            peeled.append((owners, digests, signs))
        active = np.unique(np.concatenate([owners for owners, _, _ in peeled[-PARTS:]]))
        if not len(active):
            break
    emptied, (owners, digests, signs) = ~tables.any(axis=(1, 2, 3)), map(
        np.concatenate, zip(*peeled)
    )
    return (
        emptied,
        owners[emptied[owners]],
        digests[emptied[owners]],
        signs[emptied[owners]],
    )
