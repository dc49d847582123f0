"""Jobs that evaluate incomplete drafts and incoming matches against stored match history."""
