"""Sketches and samples for answering queries without repeated full scans."""
