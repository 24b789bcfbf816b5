"""Readers: catalogue tables, text point files and folders of label files."""

from vorona.sources.point_csv import read_points_csv
from vorona.sources.tables import SCHEMAS, read_table, read_tracks_csv, table_path

__all__ = ["SCHEMAS", "read_points_csv", "read_table", "read_tracks_csv", "table_path"]
