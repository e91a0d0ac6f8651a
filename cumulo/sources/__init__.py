"""Reading and writing tables: declared schemas, versioned state, landings, exports."""
