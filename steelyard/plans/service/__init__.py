"""Scale faults and maintenance visits."""
