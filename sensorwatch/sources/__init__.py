"""Reading landed topic tables and topics, and writing tables and topics."""
