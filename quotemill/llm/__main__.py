from quotemill.llm.cli import main

main()
