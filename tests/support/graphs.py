"""Connected components using breadth-first search."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable


def find_connected_groups(
    items: list, get_keys: Callable[..., Iterable[Hashable]]
) -> list[list]:
    """Group items into connected components, where items that share a key are adjacent."""
    indices_by_key = defaultdict(list)
    for index, item in enumerate(items):
        for key in get_keys(item):
            indices_by_key[key].append(index)
    components, unvisited = [], set(range(len(items)))
    while unvisited:
        component = [unvisited.pop()]
        for index in component:
            for key in get_keys(items[index]):
                neighbours = unvisited.intersection(indices_by_key.pop(key, []))
                unvisited -= neighbours
                component.extend(neighbours)
        components.append([items[index] for index in component])
    return components
