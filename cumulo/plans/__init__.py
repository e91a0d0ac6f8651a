"""Jobs over the credits, web-event and music-catalogue tables, each with DuckDB SQL beside it."""
