"""Near-duplicate detection with SimHash: find texts whose 64-bit fingerprints are within a small Hamming distance.

``fingerprints`` computes the fingerprints, ``variants`` finds close pairs, and ``groups`` uses both to group and
deduplicate documents.
"""
