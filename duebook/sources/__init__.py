"""Readers and writers for the loan book, text and Avro feeds, and versioned outputs."""
