"""Operating modes and sequence patterns in weighings."""
