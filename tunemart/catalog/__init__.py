"""Jobs that clean the song catalog and improve how plays are matched to it."""
