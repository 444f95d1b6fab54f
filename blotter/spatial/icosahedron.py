"""Geometry of the H3 global grid: twenty icosahedron faces, each with a hexagonal lattice, and 122 base cells.

A face coordinate is a complex number whose real axis points from the face's center to one of its vertices, in
units of the distance between base cells. Only the constants are hardcoded; the lookup tables are derived from them.
"""

from __future__ import annotations

import cmath
import math
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark import cloudpickle

# H3's orientation of the icosahedron, in radians: each face's latitude, longitude and the azimuth of its axis.
FACES = np.array(
    [
        (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
        (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
        (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
        (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
        (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
        (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
        (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
        (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
        (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
        (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
        (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
        (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
        (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
        (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
        (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
        (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
        (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
        (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
        (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
        (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
    ]
)

BASE_CELL_COUNT = 122

# Distance between base cells on a face tangent to the unit sphere; also the distance from its center to an edge.
SPACING = (3 - math.sqrt(5)) / 2

# Multiplying a face coordinate by this rotates it 60 degrees counterclockwise.
SIXTH_TURN = cmath.rect(1, math.pi / 3)

# Index digits of a cell's six outer children, counterclockwise from the axis; the center child is 0.
DIGITS = "462315"

# A pentagon's child digits, counterclockwise from the child on its home face. Pentagons have no digit 1.
PENTAGON_DIGITS = "35462"

# A base cell's digits are oriented to the axis of its home face. Each face is the home face of its four interior
# cells. For each ring of five faces, these are the additional edge and vertex cells assigned to each face.
SHARED_HOMES = [
    (SIXTH_TURN, -1),
    (1 / SIXTH_TURN, 2),
    (SIXTH_TURN, 2),
    (-1, 1 / SIXTH_TURN),
]
POLAR_HOMES = [(0, 2), (19, 2)]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_face_bases() -> np.ndarray:
    latitude, longitude, azimuth = FACES.T
    center = np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )
    east = np.stack([-np.sin(longitude), np.cos(longitude), np.zeros(len(FACES))], 1)
    real_axis = (
        np.cos(azimuth)[:, None] * np.cross(center, east)
        + np.sin(azimuth)[:, None] * east
    )
    return np.stack([center, real_axis, np.cross(center, real_axis)])


# Unit vectors per face: its center, and its real and imaginary axes.
CENTERS, REAL_AXES, IMAGINARY_AXES = _build_face_bases()
_ADJACENT_FACES = np.argsort(-CENTERS @ CENTERS.T)[:, 1:4]


@dataclass(frozen=True)
class BaseCellPlacement:
    """The position and orientation of a base cell in one face's lattice.

    `turns` maps each leading non-zero digit to the number of 60-degree rotations to apply to digits from this face.
    """

    face: int
    place: complex
    base_cell: int
    turns: tuple[int, ...]


def to_sphere(faces: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Convert face coordinates to unit vectors, folding any that cross an edge onto the adjacent face."""
    points = CENTERS[faces] + SPACING * (
        coords.real[:, None] * REAL_AXES[faces]
        + coords.imag[:, None] * IMAGINARY_AXES[faces]
    )
    while True:
        nearest = np.einsum(
            "pak,pk->pa", CENTERS[_ADJACENT_FACES[faces]], points
        ).argmax(1)
        next_faces = _ADJACENT_FACES[faces, nearest]
        source = CENTERS[faces]
        target = CENTERS[next_faces]
        edge_normal = _normalize(target - _dot(target, source) * source)
        mirror_normal = _normalize(source - target)
        overage = _dot(points, edge_normal) - SPACING
        crosses_edge = overage > 1e-12
        if not crosses_edge.any():
            return _normalize(points)
        reflected = points - 2 * overage * edge_normal
        points = np.where(
            crosses_edge,
            reflected - 2 * _dot(reflected, mirror_normal) * mirror_normal,
            points,
        )
        faces = np.where(crosses_edge[:, 0], next_faces, faces)


@cache
def placements() -> list[BaseCellPlacement]:
    """Return a placement for every base cell overlapping each face. Base cells are numbered from north to south."""
    home_positions = POLAR_HOMES + [
        (face, coord)
        for face in range(len(FACES))
        for coord in (0, 1, SIXTH_TURN**2, SIXTH_TURN**4, *SHARED_HOMES[face // 5])
    ]
    home_positions.sort(key=lambda position: -_sample_neighborhood(*position)[0, 2])
    home_neighborhoods = np.array(
        [_sample_neighborhood(*position) for position in home_positions]
    )

    pentagon_coords = [2 * SIXTH_TURN**rotation for rotation in (0, 2, 4)]
    hexagon_coords = [
        0,
        *(
            step * SIXTH_TURN**rotation
            for step in (1, 1 + SIXTH_TURN)
            for rotation in range(6)
        ),
    ]
    cell_placements = []
    for face in range(len(FACES)):
        for coord in hexagon_coords + pentagon_coords:
            center, *ring = _sample_neighborhood(face, coord)
            base_cell = int((home_neighborhoods[:, 0] @ center).argmax())
            home_ring = home_neighborhoods[base_cell, 1:]
            if coord in pentagon_coords:
                rotations = _pentagon_rotations(face, coord, home_ring[3], center)
            else:
                rotations = (int((home_ring @ ring[0]).argmax()),) * 7
            cell_placements.append(
                BaseCellPlacement(face, complex(coord), base_cell, rotations)
            )
    return cell_placements


def _pentagon_rotations(
    face: int, vertex: complex, home_face_point: np.ndarray, center: np.ndarray
) -> tuple[int, ...]:
    """Return a pentagon's rotation count for each leading digit on the given face.

    Five faces meet at a pentagon, each containing one of its children and parts of the two adjacent children.
    """
    start = np.cross(center, home_face_point)
    end = np.cross(center, CENTERS[face])
    face_offset = round(
        math.atan2(np.cross(start, end) @ center, start @ end) / math.radians(72)
    )
    inward_direction = round(cmath.phase(-vertex) / math.radians(60))
    rotations = [0] * 7
    for offset in (-1, 0, 1):
        direction = (inward_direction + offset) % 6
        rotations[int(DIGITS[direction])] = (
            DIGITS.index(PENTAGON_DIGITS[(face_offset + offset) % 5]) - direction
        ) % 6
    return tuple(rotations)


def _sample_neighborhood(face: int, coord: complex) -> np.ndarray:
    """Return unit vectors for a face coordinate, then for a small offset in each of the six directions."""
    offsets = np.array([0, *(0.1 * SIXTH_TURN**rotation for rotation in range(6))])
    return to_sphere(np.full(len(offsets), face), coord + offsets)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(1, keepdims=True)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(_dot(vectors, vectors))
