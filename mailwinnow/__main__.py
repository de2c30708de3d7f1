from mailwinnow.cli import main

main()
