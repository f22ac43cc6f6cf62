"""Table readers, writers and storage layouts."""
