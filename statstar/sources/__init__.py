"""Input tables, the CSV feed reader, the versioned star store and the reporting view."""
