"""Column expressions shared by the operators: regex rules, array scans, keyed hashes and DICOM value parsing."""
