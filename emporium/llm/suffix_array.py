"""Linear suffix sorting by groups of equal Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    Suffixes start out grouped by their first byte. Groups are taken from the highest to the
    lowest; each one moves the nearest suffixes before its members that belong to lower groups
    up within their own groups, since their common prefixes grow by the same string. At the end
    every group holds the suffixes with one longest Lyndon prefix. Those are ordered by what
    follows that prefix, so one pass over the growing result places them all.
    """
    n = len(text) + 1
    symbols = [byte + 1 for byte in text]
    symbols.append(0)
    counts = [0] * 257
    for symbol in symbols:
        counts[symbol] += 1
    first, at = [0] * 257, 0
    for symbol, count in enumerate(counts):
        first[symbol] = at
        at += count
    group = [first[symbol] for symbol in symbols]   # start of a suffix's group
    size = [0] * n                                  # by group start
    order, place = [0] * n, [0] * n                 # members of groups and where they stand
    for suffix, start in enumerate(group):
        slot = start + size[start]
        size[start] += 1
        order[slot], place[suffix] = suffix, slot
    before = [-1] * n                               # nearest earlier suffix in a lower group

    end = n
    while end > 1:
        start = group[order[end - 1]]
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        end = start
        times: dict[int, int] = {}
        for suffix in members:
            earlier = suffix - 1
            while earlier >= 0 and group[earlier] >= start:
                earlier = before[earlier]
            before[suffix] = earlier
            if earlier >= 0:
                times[earlier] = times.get(earlier, 0) + 1
        if not times:
            continue
        # suffixes followed by more copies of the members' prefix stand higher
        by_times: dict[int, list[int]] = {}
        for suffix, count in times.items():
            by_times.setdefault(count, []).append(suffix)
        for count in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for suffix in by_times[count]:
                old = group[suffix]
                size[old] -= 1
                slot, here = old + size[old], place[suffix]
                other = order[slot]
                order[here], place[other] = other, here
                order[slot], place[suffix] = suffix, slot
                moved[old] = moved.get(old, 0) + 1
            for suffix in by_times[count]:
                moved_from = group[suffix]
                group[suffix] = moved_from + size[moved_from]
            for old, number in moved.items():
                size[old + size[old]] = number

    placed = [False] * n
    result = [0] * n
    result[0] = n - 1
    placed[n - 1] = True
    for rank in range(n):
        suffix = result[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            # ``size`` now counts how many of a group have been placed, from below zero
            slot = place[start] if size[start] < 0 else start
            result[slot] = suffix
            place[start], size[start] = slot + 1, -1
            placed[suffix] = True
            suffix = before[suffix]
    return result[1:]
