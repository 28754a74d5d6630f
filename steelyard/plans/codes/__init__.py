"""Matrix codes and traceability."""
