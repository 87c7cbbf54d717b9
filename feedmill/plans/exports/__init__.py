"""Jobs that export delimited files to recipients and import them back."""
