"""Tables, export lines, CSV files on disk, SQL reads and safe table publishing."""
